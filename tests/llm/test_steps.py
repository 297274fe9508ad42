from tripline.llm import steps


def test_staged_tables_leave_no_shuffle_files(spark, scratch):
    def files():
        return {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()) if f.getName().startswith("shuffle")}

    before = files()
    frame = steps.written(spark.range(1_000).selectExpr("id % 7 as k").groupBy("k").count(), f"{scratch}/staged")
    left = files() - before
    assert frame.count() == 7 and not left
