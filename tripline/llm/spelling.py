"""Group the spelling variants of a vocabulary by permuterm rotations.

A word of n letters, closed by a terminator, has n + 1 rotations.  Without its last letter, a rotation is
what the word shares with every word that has another letter in that place, and it equals a whole rotation of
the word that lacks the letter.  So when the rotations are sorted, words one edit apart stand together under
one prefix, whatever the place of the edit.  The words of such a group differ in one letter only, so no group
is larger than the alphabet by more than one, however common a word is.

Words are numbered by falling frequency first.  Rotations carry this number alone, and the most frequent
neighbour is the one with the smallest number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.steps import written
from tripline.session import run_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_CHARS = 6
MIN_COUNT = 5
# A word is taken for a variant if its most frequent neighbour is at least this many times as frequent.
TIMES_AS_FREQUENT = 5
# Longer rotations are compared by a 128-bit digest, so that a very long word needs no square of its length.
ROTATION_CHARS = 64


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, capitals, capitals.lower()))


def words_in(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) for every run of letters in the texts of `docs` (doc_id, text); null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    return runs.select("doc_id", lower_ascii(F.col("run")).alias("word"))


def numbered_vocabulary(words: DataFrame, min_chars: int, min_count: int) -> DataFrame:
    """(rank, word, n): more frequent words have smaller ranks, and of equally frequent ones the first in code-point order."""
    counts = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    return counts.orderBy(F.desc("n"), "word").select(F.monotonically_increasing_id().alias("rank"), "word", "n")


def rotations(vocabulary: DataFrame) -> DataFrame:
    """(key, rank, whole, doubled): every rotation, once whole and once without its last letter.

    `doubled` marks a missing letter that also follows its place.  Leaving out either of two equal letters
    gives the same word, so only the later one counts as left out.
    """
    marked = vocabulary.select("rank", F.concat("word", F.lit("\n")).alias("word"), F.char_length("word").alias("size"))
    turned = marked.select("rank", "word", "size", F.explode(F.expr("sequence(0, size)")).alias("at"))
    turned = turned.select("rank", "size", "at", F.expr("concat(substring(word, at + 2), left(word, at))").alias("head"), F.expr("substring(word, at + 1, 1)").alias("last"))
    whole = F.struct(F.concat("head", "last").alias("key"), F.lit(True).alias("whole"), F.lit(False).alias("doubled"))
    cut = F.struct(F.col("head").alias("key"), F.lit(False).alias("whole"), F.expr("startswith(head, last)").alias("doubled"))
    both = turned.select("rank", F.explode(F.when(F.col("at") < F.col("size"), F.array(whole, cut)).otherwise(F.array(whole))).alias("r"))
    key = F.when(F.char_length("r.key") <= ROTATION_CHARS, F.col("r.key")).otherwise(F.md5("r.key"))
    return both.select(key.alias("key"), "rank", "r.whole", "r.doubled")


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """(rank, n_near, nearest): how many words are one edit away, and the most frequent of them."""
    group = Window.partitionBy("key").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct("rank", "whole", "doubled")
    # Besides itself, a word can have one member of its group that is no neighbour, so three are enough.
    first = F.array(*[F.nth_value(member, i).over(group) for i in (1, 2, 3)])
    counted = rotations(vocabulary).select(
        "rank", "whole", "doubled", first.alias("first"), F.count("*").over(group).alias("members"),
        F.count_if("whole").over(group).alias("wholes"), F.count_if("doubled").over(group).alias("doubles"))
    found = counted.where("members > 1").select(
        "rank",
        F.expr("case when whole then members - 1 - doubles when doubled then members - 1 - wholes else members - 1 end").alias("near"),
        F.expr("filter(first, m -> m.rank <> rank and not (m.whole and doubled) and not (m.doubled and whole))[0].rank").alias("nearest"))
    return found.where("near > 0").groupBy("rank").agg(F.sum("near").alias("n_near"), F.min("nearest").alias("nearest"))


def last_forms(forms: DataFrame, out: str) -> DataFrame:
    """(rank, root): where the chain of forms (rank, form) of each word ends.

    Every round doubles how far a word has followed its chain.  Forms are ever more frequent, so chains are short.
    """
    roots, number = forms.select("rank", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        joined = written(roots.join(further, "root", "left").select("rank", "root", "next"), f"{out}/{number}")
        roots, number = joined.select("rank", F.coalesce("next", "root").alias("root")), number + 1
        if not joined.where("next is not null").limit(1).count():
            return roots


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Each different word of `words` (word) that is long and frequent enough, with the form it is a variant of.

    `n` counts the word and `n_near` the other such words that differ from it by one inserted, deleted or replaced
    character.  `form` is the most frequent of these (of equals the first in code-point order) if it is at least
    five times as frequent as the word, else null; `form_n` counts it.  `root` is where a chain of forms ends, the
    word itself if it has none.  Null words are left out, and no words give no rows.
    """
    out = run_dir(words.sparkSession, "spelling-variants")
    vocabulary = written(numbered_vocabulary(words, min_chars, min_count), f"{out}/vocabulary")
    near = vocabulary.join(neighbours(vocabulary), "rank", "left")
    named = vocabulary.select(F.col("rank").alias("nearest"), F.col("n").alias("form_n"), F.col("word").alias("form"))
    enough = F.col("form_n") >= TIMES_AS_FREQUENT * F.col("n")
    described = near.join(named, "nearest", "left").select(
        "rank", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(enough, F.col(c)).alias(c) for c in ("form", "form_n")], F.when(enough, F.col("nearest")).alias("form_rank"))
    described = written(described, f"{out}/described")
    roots = last_forms(described.where("form_rank is not null").select("rank", F.col("form_rank").alias("form")), f"{out}/roots")
    roots = roots.join(vocabulary.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root").select("rank", "root_word")
    return described.join(roots, "rank", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among all words of `docs` (doc_id, text)."""
    return spelling_variants(words_in(docs))
