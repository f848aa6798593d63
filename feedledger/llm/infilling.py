"""Fill-in-the-middle training texts: a text's middle moves behind its suffix.

A regular expression built for each row cuts the text. Its groups repeat the
token pattern a counted number of times, so one match captures the prefix, the
middle and the suffix. They are possessive: the pattern never steps back, and a
long text costs time in proportion to its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A token: a word with the white space before it, or white space at the end.
TOKEN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
#: Marks in front of the prefix, suffix and middle. None starts inside another,
#: so in a text without them the marks put in are the only ones.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"


def draws(seed: int, doc_id: Column, count: int = 4) -> list[Column]:
    """Random 32-bit numbers that depend on the seed and the document only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` % of ``docs`` (doc_id, text) for filling in the middle.

    Returns one row per input row: doc_id, text, n (tokens), form, prefix_chars,
    middle_chars and output. Of the rearranged texts, ``suffix_first`` % have form
    "spm" (suffix, prefix, middle), the others "psm" (prefix, suffix, middle).
    Form "plain" keeps the text as it is, with null lengths; so do empty texts and
    those that hold a mark already. Null text is empty. The two cuts fall on any
    token bounds, so each part may be empty. Repeated rows give equal rows; all
    rows with a null doc_id share their draws.
    """
    text = F.coalesce("text", F.lit(""))
    first, second, chosen, order = draws(seed, F.col("doc_id"))
    rearranged = (text != "") & ~text.rlike(MARKS) & (chosen % 100 < percent)
    form = F.when(~rearranged, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    counted = docs.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(TOKEN)).cast("long").alias("n"), form.alias("form"))

    cuts = [draw % (F.col("n") + 1) for draw in (first, second)]
    start, end = F.least(*cuts), F.greatest(*cuts)
    pattern = F.format_string(rf"(?s)\A((?:{TOKEN}){{%d}}+)((?:{TOKEN}){{%d}}+)(.*+)", start, end - start)
    places = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, places))
    made = counted.withColumn("output", output).withColumn("parts", _parts())
    return made.select("doc_id", "text", "n", "form", _length("prefix"), _length("middle"), "output")


def _parts() -> Column:
    """Prefix, middle and suffix of an output, null if it is a plain text."""
    cut = F.split("output", MARKS)
    prefix, suffix = (F.when(F.col("form") == "spm", cut[a]).otherwise(cut[b]) for a, b in ((2, 1), (1, 2)))
    return F.when(F.col("form") != "plain", F.struct(prefix.alias("prefix"), cut[3].alias("middle"), suffix.alias("suffix")))


def _length(part: str) -> Column:
    return F.char_length(f"parts.{part}").cast("long").alias(f"{part}_chars")


def restored(outputs: DataFrame) -> DataFrame:
    """Add ``restored``: the original text, rebuilt from output and form alone."""
    cut = outputs.withColumn("parts", _parts())
    text = F.coalesce(F.concat("parts.prefix", "parts.middle", "parts.suffix"), F.col("output"))
    return cut.withColumn("restored", text).drop("parts")
