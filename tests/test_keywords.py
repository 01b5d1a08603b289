"""Title keyword operators on small hand-built titles."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.text import WORD_PATTERN, extract_words, lower_chars
from tallyspark.operators import keywords as kw
from tallyspark.sources.tables import TITLES_SCHEMA

# Made-up titles; one opens with an unbalanced quote, one has a null genre.
TITLES = [
    ("t1", "movie", "The Runaway Princess", "Crime,Drama"),
    ("t2", "movie", "Love, Love & War 2", "Sci-Fi"),
    ("t3", "short", "L'été of Love", "Drama"),
    ("t4", "tvSeries", "Love Story", "Drama"),
    ("t5", "movie", '"Bôkô', None),
    ("t6", "movie", "Die Princess", "Drama"),
]
STOPS = [("the", "en"), ("of", "en"), ("die", "de"), ("war", "en"), ("war", "de")]


def _titles(spark):
    rows = [(t, ty, p, p, 0, None, None, None, g) for t, ty, p, g in TITLES]
    return spark.createDataFrame(rows, TITLES_SCHEMA)


def _stops(spark):
    return spark.createDataFrame(STOPS, "word string, lang string")


def test_words_keep_apostrophes_digits_and_accents(spark):
    df = spark.createDataFrame([("L'été 2 Bôkô_x, \"Quote\tTab",), (None,)], "t string")
    got = [r.w for r in df.select(extract_words("t").alias("w")).collect()]
    assert got == [["l'été", "2", "bôkô_x", "quote", "tab"], None]


def test_per_character_lowering(spark):
    df = spark.createDataFrame([("ΠΟΤΑΜΌΣ LOVE",)], "t string")
    assert df.select(extract_words("t").alias("w")).first().w == ["ποταμόσ", "love"]


def test_top_keywords_counts_occurrences_and_breaks_ties_by_word(spark):
    counts = kw.title_keyword_counts(_titles(spark), kw.stop_word_union(_stops(spark), None))
    got = [(r.rank, r.word, r.n) for r in kw.top_keywords(counts, 50).collect()]
    assert got == [
        (1, "love", 3), (2, "princess", 2), (3, "2", 1), (4, "bôkô", 1), (5, "l'été", 1),
        (6, "runaway", 1),
    ]


def test_stop_word_listed_twice_removes_once(spark):
    words = kw.word_occurrences(_titles(spark), "primary_title", ["tconst"])
    kept = kw.remove_stop_words(words, kw.stop_word_union(_stops(spark), None))
    assert kept.filter(F.col("word") == "war").count() == 0
    assert kept.count() == words.count() - words.filter(F.col("word").isin("the", "of", "die", "war")).count()


def _by_genre(spark, compat):
    titles = _titles(spark)
    if not compat:
        titles = titles.filter(F.col("genres").isNotNull())
    counts = kw.title_keyword_counts(
        titles, kw.stop_word_union(_stops(spark), None), ("movie",),
        group="genre", group_expr=kw.genre_names("genres", compat=compat),
    )
    top = kw.top_keywords_by_group(counts, "genre", 15)
    return sorted((r.genre, r.rank, r.word, r.n) for r in top.collect())


def test_keywords_by_genre_split_on_commas(spark):
    assert _by_genre(spark, False) == [
        ("Crime", 1, "princess", 1), ("Crime", 2, "runaway", 1),
        ("Drama", 1, "princess", 2), ("Drama", 2, "runaway", 1),
        ("Sci-Fi", 1, "love", 2), ("Sci-Fi", 2, "2", 1),
    ]


def test_keywords_by_genre_compat_splits_like_words(spark):
    assert _by_genre(spark, True) == [
        ("Crime", 1, "princess", 1), ("Crime", 2, "runaway", 1),
        ("Drama", 1, "princess", 2), ("Drama", 2, "runaway", 1),
        ("Fi", 1, "love", 2), ("Fi", 2, "2", 1),
        ("N", 1, "bôkô", 1),
        ("Sci", 1, "love", 2), ("Sci", 2, "2", 1),
    ]


def test_per_group_top_k_cuts_ties_by_word(spark):
    counts = spark.createDataFrame(
        [("g", "b", 2), ("g", "a", 2), ("g", "c", 2), ("h", "z", 1)], "genre string, word string, n bigint"
    )
    got = sorted((r.genre, r.rank, r.word) for r in kw.top_keywords_by_group(counts, "genre", 2).collect())
    assert got == [("g", 1, "a"), ("g", 2, "b"), ("h", 1, "z")]


def test_per_group_top_k_plans_a_group_limit(spark):
    counts = spark.range(1000).select(
        (F.col("id") % 3).cast("string").alias("genre"), F.col("id").cast("string").alias("word"),
        F.col("id").alias("n"),
    )
    plan = kw.top_keywords_by_group(counts, "genre", 15)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_empty_selection_gives_no_rows(spark):
    counts = kw.title_keyword_counts(_titles(spark), kw.stop_word_union(_stops(spark)), ("video",))
    assert kw.top_keywords(counts).count() == 0
    assert kw.stop_word_union(_stops(spark), []).count() == 0


def test_lowering_whole_title_equals_lowering_each_word(spark):
    titles = ["ΟΔΟΣ ΣΑΣ", "İSTANBUL'DA", "STRAẞE ǅungla", "Ⅻ Ⓐb", "été L'ÉTÉ", "Ｆｕｌｌ１２", "A_b-C"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    per_word = F.transform(F.regexp_extract_all("t", F.lit(WORD_PATTERN), 0), lambda w: lower_chars(w))
    rows = df.select(extract_words("t").alias("a"), per_word.alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    assert rows[0].a == ["οδοσ", "σασ"]


_TITLE_WORD = st.sampled_from(["Love", "love", "WAR", "the", "Night", "2", "l'été", "x"])
_GENRES = st.one_of(st.none(), st.lists(st.sampled_from(["Drama", "Sci-Fi", "Crime", ""]), max_size=3).map(",".join))


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["movie", "short"]), st.lists(_TITLE_WORD, max_size=5), _GENRES),
                     min_size=1, max_size=12))
def test_keywords_by_genre_match_brute_force(spark, rows):
    titles = [(f"t{i}", ty, " ".join(ws), " ".join(ws), 0, None, None, None, g) for i, (ty, ws, g) in enumerate(rows)]
    df = spark.createDataFrame(titles, TITLES_SCHEMA)
    stops = {w for w, _ in STOPS}
    counts = Counter()
    for _, ty, title, _, _, _, _, _, genres in titles:
        if ty != "movie" or genres is None:
            continue
        words = [w.lower() for w in title.split() if w.lower() not in stops]
        for g in (g for g in genres.split(",") if g):
            counts.update((g, w) for w in words)
    want = {}
    for (g, w), n in sorted(counts.items(), key=lambda x: (x[0][0], -x[1], x[0][1])):
        if len(want.setdefault(g, [])) < 3:
            want[g].append((w, n))
    cnt = kw.title_keyword_counts(df.filter(F.col("genres").isNotNull()), kw.stop_word_union(_stops(spark), None),
                                  ("movie",), group="genre", group_expr=kw.genre_names("genres"))
    got = {}
    for r in kw.top_keywords_by_group(cnt, "genre", 3).orderBy("genre", "rank").collect():
        got.setdefault(r.genre, []).append((r.word, r.n))
    assert got == want
