"""Personal data in texts, and the terms that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.words import ascii_lower, row_key, words
from tallyspark.operators.joins import bounded_broadcast
from tallyspark.session import materialize

LOCAL = r"[A-Za-z0-9._%+-]"
BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Kinds of personal data in the order in which spans with one start are listed.
#: A text without the sign named second has none of the kind.  Possessive
#: repeats, and starts only where a run of characters starts, keep the time in
#: proportion to the text; they find the same matches as the plain patterns.
KINDS = {
    "email": ("@", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": ("", r"[0-9](?:[ -]?[0-9])++"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]"),
}

#: Characters on either side of a find by which its surroundings are told apart.
REACH = 80
#: Terms are words of at least so many characters.
LEAST_TERM = 4
LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
#: If more words than this go with a value, they are those of one text in several versions.
MOST_TERMS = 8


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's pattern is one: number sizes, digit counts and check digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _matches(text: Column, pattern: Column) -> Column:
    """The matches in a text, each with the text between it and the match before; one more entry holds the rest."""
    gaps = F.transform(
        F.split(text, pattern),
        lambda x: F.struct(
            F.length(x).alias("size"), F.left(x, F.lit(REACH)).alias("head"), F.right(x, F.lit(REACH)).alias("tail")
        ),
    )
    return F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))


def find_personal_data(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per find: ``row, kind, start, stop, value``, and the text just ``before`` and ``after`` it.

    Places count characters from 0.  They are sums of the lengths of what
    stands earlier in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = [
        F.struct(F.lit(kind).alias("kind"), F.when(F.contains(text, F.lit(sign)), _matches(text, F.lit(pattern))).alias("found"))
        for kind, (sign, pattern) in KINDS.items()
    ]
    in_text = Window.partitionBy("row", "copy", "kind").orderBy("at")
    size = F.coalesce(F.length("found.value"), F.lit(0))
    row = row_key(F.col(id_col), F.col(text_col)).alias("row")
    # An outer explode: for a plain one the optimizer tests the arrays beforehand, which matches every text twice.
    return (
        docs.select(row, F.monotonically_increasing_id().alias("copy"), F.explode(F.array(*kinds)).alias("of"))
        .select("row", "copy", "of.kind", F.posexplode_outer("of.found").alias("at", "found"))
        .withColumn("stop", F.sum(F.col("found.gap.size") + size).over(in_text).cast("int"))
        .withColumn("after", F.lead("found.gap.head").over(in_text))
        .where(F.col("found.value").isNotNull() & is_valid(F.col("kind"), F.col("found.value")))
        .select(
            "row", "kind", (F.col("stop") - size).alias("start"), "stop", F.col("found.value").alias("value"),
            F.col("found.gap.tail").alias("before"), "after",
        )
        .distinct()
    )


def disclosing_terms(
    finds: DataFrame, docs: DataFrame, id_col: str, text_col: str, threshold: float
) -> DataFrame:
    """Terms that reveal personal data, wherever they occur: ``row, kind, start, stop, value, disclosed``.

    What a term discloses of a value is the chance that a document with the term
    holds the value: at 1/2, all but one bit of the value's information is
    given away.  Of the different surroundings that the value has in documents
    with the term, the first is no evidence, as every word there goes with the
    value; copies of one text thus never make its words suspicious.  Nor do
    versions of one text: if many words go with the value, as many surroundings
    as they have on average are no evidence.
    """
    row = row_key(F.col(id_col), F.col(text_col)).alias("row")
    term = F.explode(F.filter(F.array_distinct(words(F.col(text_col))), lambda x: F.length(x) >= LEAST_TERM)).alias("word")
    value = F.concat("kind", F.lit(":"), "value").alias("about")
    held = finds.select("row", value, F.xxhash64("before", "after").alias("context"))
    held = materialize(held.groupBy("row", "about").agg(F.min("context").alias("context")))
    # A value with one surrounding discloses nothing by the discount, so its words need no count.
    holders = held.groupBy("about").agg(F.count_distinct("context").alias("with_value")).where("with_value > 1")
    holders = materialize(holders)
    values = held.join(bounded_broadcast(holders.select("about")), "about").groupBy("row")
    values = materialize(values.agg(F.collect_list(F.struct("about", "context")).alias("values")))
    pairs = (
        docs.select(row, F.col(text_col))
        .join(bounded_broadcast(values), "row")
        .select("values", term)
        .select("word", F.explode("values").alias("of"))
        .groupBy("of.about", "word")
        .agg(F.count_distinct("of.context").alias("both"), F.count("*").alias("rows"))
    )
    pairs = materialize(pairs.where("both > 1"))
    # Words are counted before the join, so that it meets each of them once.
    seen = docs.select(term).groupBy("word").agg(F.count("*").alias("seen"))
    seen = seen.join(bounded_broadcast(materialize(pairs.select("word").distinct())), "word")
    with_word = F.col("seen") - F.col("rows") + F.col("both")
    told = pairs.join(seen, "word").withColumn("with_word", with_word)
    # How often the words that go with a value go with it on average: in versions of one text, as often as there are versions.
    own, same_value = F.when(F.col("both") >= threshold * F.col("with_word"), F.col("both")), Window.partitionBy("about")
    versions = F.when(F.count(own).over(same_value) > MOST_TERMS, F.avg(own).over(same_value)).otherwise(1.0)
    disclosed = F.round((F.col("both") - versions) / F.col("with_word"), 9)
    strong = told.withColumn("disclosed", disclosed).where(F.col("disclosed") >= threshold)
    strong = bounded_broadcast(materialize(strong.groupBy("word").agg(F.max("disclosed").alias("disclosed"))))

    # Each text is searched for its own terms only.
    holding = materialize(docs.select(row, term).join(strong, "word").groupBy("row").agg(F.collect_set("word").alias("terms")))
    pattern = F.concat(F.lit(f"(?<!{LETTER})(?i:"), F.array_join("terms", "|"), F.lit(f")(?!{LETTER})"))
    texts = docs.select(row, F.monotonically_increasing_id().alias("copy"), F.col(text_col).alias("text"))
    found = texts.join(bounded_broadcast(holding), "row").select("row", "copy", F.posexplode(_matches(F.col("text"), pattern)).alias("at", "found"))
    in_text = Window.partitionBy("row", "copy").orderBy("at")
    size = F.coalesce(F.length("found.value"), F.lit(0))
    return (
        found.withColumn("stop", F.sum(F.col("found.gap.size") + size).over(in_text).cast("int"))
        .select("row", "stop", F.col("found.value").alias("value"))
        .withColumn("word", ascii_lower(F.col("value")))
        .join(strong, "word")
        .select("row", F.lit("term").alias("kind"), (F.col("stop") - F.length("value")).alias("start"), "stop", "value", "disclosed")
        .distinct()
    )


def sanitise(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    generalise_at: float = 0.5,
    remove_at: float = 0.9,
) -> DataFrame:
    """Replaces personal data in ``text_col`` and adds the spans that were replaced as an array ``private``.

    E-mail addresses, IP addresses, card and phone numbers become ``<EMAIL>``
    and so on.  Terms that disclose them with a chance of at least
    ``generalise_at`` become ``<NAME>``, ``<NUMBER>`` or ``<WORD>``; from
    ``remove_at`` on they are removed.  Spans are (start, rank, kind, stop, by)
    in order of start, then kind; places count characters of the given text.

    Null texts stay null and have no spans, as empty ones.  Repeated rows stay
    and get the same spans.  A column named ``private`` is replaced.
    """
    finds = materialize(find_personal_data(docs, id_col, text_col))
    near = disclosing_terms(finds, docs, id_col, text_col, generalise_at)
    shape = (
        F.when(F.col("disclosed") >= remove_at, "")
        .when(F.col("value").rlike("[0-9]"), "<NUMBER>")
        .when(F.left("value", F.lit(1)) != F.lower(F.left("value", F.lit(1))), "<NAME>")
        .otherwise("<WORD>")
    )
    spans = finds.select("row", "kind", "start", "stop", F.concat(F.lit("<"), F.upper("kind"), F.lit(">")).alias("by"))
    least = near.groupBy("row", "kind", "start", "stop").agg(F.min(shape).alias("by"))
    rank = F.array_position(F.lit([*KINDS, "term"]), F.col("kind"))
    earlier = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        spans.union(least)
        .withColumn("rank", rank)
        .withColumn("done", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
        .where((F.col("kind") != "term") | (F.col("start") >= F.col("done")))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "stop", "by", "done"))).alias("spans"))
        .withColumnRenamed("row", "_key")
    )
    # The key is made before the join, so that the text moves only if the caller wants it.
    kept = F.struct(*(c for c in docs.columns if c != "private")).alias("_row")
    joined = docs.select(kept, row_key(F.col(id_col), F.col(text_col)).alias("_key")).join(spans, "_key", "left")
    text, found = F.col("_row")[text_col], F.col("spans")

    def replaced(x: Column) -> Column:
        between = F.substring(text, x.done + 1, F.greatest(x.start - x.done, F.lit(0)))
        return F.when(x.stop > x.done, F.concat(between, x.by)).otherwise("")

    rest = F.substring(text, F.array_max(F.transform(found, lambda x: x.stop)) + 1, F.length(text))
    clean = F.when(found.isNull(), text).otherwise(F.concat(F.array_join(F.transform(found, replaced), ""), rest))
    columns = [(clean if c == text_col else F.col("_row")[c]).alias(c) for c in docs.columns if c != "private"]
    empty = F.array().cast(spans.schema["spans"].dataType)
    return joined.select(*columns, F.coalesce(found, empty).alias("private"))
