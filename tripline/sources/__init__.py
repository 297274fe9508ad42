"""Reading and writing trip data: stores, topics, CSV files and documents."""
