"""Title keyword jobs over the ``titles`` and ``stop_words`` tables.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame.  Jobs that also publish a text report write it under the
session's checkpoint folder (see ``tallyspark.session``) or a given path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import keywords as kw
from tallyspark.session import materialize, work_folder
from tallyspark.sources import reports, titles_tsv
from tallyspark.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "titles"), read_table(spark, data_dir, "stop_words")


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of every title, lower-cased, with its 1-based position."""
    titles = read_table(spark, data_dir, "titles")
    return kw.word_occurrences(titles, "primary_title", ["tconst"])


def title_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences of movies and shorts minus the five-language stop words.

    Positions are those before removal.
    """
    titles, stops = _inputs(spark, data_dir)
    movies = titles.filter(F.col("title_type").isin("movie", "short"))
    words = kw.word_occurrences(movies, "primary_title", ["tconst"])
    return kw.remove_stop_words(words, kw.stop_word_union(stops))


def stop_word_union(spark: SparkSession, data_dir: str, langs=kw.KEYWORD_LANGS) -> DataFrame:
    """The distinct stop words of the chosen languages."""
    return kw.stop_word_union(read_table(spark, data_dir, "stop_words"), langs)


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every non-stop word in titles of movies and shorts."""
    titles, stops = _inputs(spark, data_dir)
    return kw.title_keyword_counts(titles, kw.stop_word_union(stops), ("movie", "short"))


def title_keywords_top(
    spark: SparkSession, data_dir: str, k: int = 50, report_path: str | None = None
) -> DataFrame:
    """The k most frequent non-stop title words of movies and shorts.

    Also writes the report lines ``n<TAB>"word"`` as one text folder.
    """
    return _reported(title_word_counts(spark, data_dir), k, report_path or work_folder(spark, "title_keywords_top"))


def title_keywords_from_files(
    spark: SparkSession, files: str, stop_words: DataFrame, report_path: str, k: int = 50
) -> DataFrame:
    """The same keywords and report from tab-separated title files."""
    titles = titles_tsv.read_titles_tsv(spark, files)
    counts = kw.title_keyword_counts(titles, kw.stop_word_union(stop_words), ("movie", "short"))
    return _reported(counts, k, report_path)


def _reported(counts: DataFrame, k: int, path: str) -> DataFrame:
    top = kw.top_keywords(counts, k).transform(materialize)
    reports.write_lines(
        top.withColumn("line", reports.count_word_line(F.col("n"), F.col("word"))).coalesce(1),
        "line", path, order=[F.col("rank")],
    )
    return top


def title_keywords_report(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Top title keywords as report lines: ``rank, line`` (``n<TAB>"word"``)."""
    top = kw.top_keywords(title_word_counts(spark, data_dir), k).transform(materialize)
    out = top.select("rank", reports.count_word_line(F.col("n"), F.col("word")).alias("line"))
    reports.write_lines(out.coalesce(1), "line", work_folder(spark, "title_keywords_report"),
                        order=[F.col("rank")])
    return out


def _genre_counts(spark: SparkSession, data_dir: str, compat: bool) -> DataFrame:
    titles, stops = _inputs(spark, data_dir)
    if not compat:
        titles = titles.filter(F.col("genres").isNotNull())
    return kw.title_keyword_counts(
        titles,
        kw.stop_word_union(stops, None),
        ("movie",),
        group="genre",
        group_expr=kw.genre_names("genres", compat=compat),
    )


def title_genre_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every non-stop title word per genre, movies only."""
    return _genre_counts(spark, data_dir, compat=False)


def title_keywords_by_genre(
    spark: SparkSession, data_dir: str, k: int = 15, report_path: str | None = None
) -> DataFrame:
    """The k most frequent non-stop title words per genre, movies only.

    Also writes report lines ``["genre", "word"]<TAB>n``.
    """
    top = kw.top_keywords_by_group(_genre_counts(spark, data_dir, False), "genre", k).transform(materialize)
    path = report_path or work_folder(spark, "title_keywords_by_genre")
    lines = top.withColumn(
        "line", reports.group_word_count_line(F.col("genre"), F.col("word"), F.col("n"))
    )
    reports.write_lines(lines, "line", path, order=[F.col("genre"), F.col("rank")])
    return top


def title_keywords_by_genre_compat(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Per-genre top words with genres split by the word pattern (legacy genre reading)."""
    return kw.top_keywords_by_group(_genre_counts(spark, data_dir, True), "genre", k)


def title_keywords_by_genre_report(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Per-genre top words as report lines: ``genre, rank, line``."""
    top = kw.top_keywords_by_group(_genre_counts(spark, data_dir, False), "genre", k).transform(materialize)
    out = top.select(
        "genre", "rank", reports.group_word_count_line(F.col("genre"), F.col("word"), F.col("n")).alias("line")
    )
    reports.write_lines(out, "line", work_folder(spark, "title_keywords_by_genre_report"),
                        order=[F.col("genre"), F.col("rank")])
    return out


def title_keywords_by_type(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k most frequent non-stop title words of every title type."""
    titles, stops = _inputs(spark, data_dir)
    counts = kw.title_keyword_counts(titles, kw.stop_word_union(stops), None, group="title_type")
    return kw.top_keywords_by_group(counts, "title_type", k)


def title_keywords_by_decade(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k most frequent non-stop title words of movies and shorts per release
    decade (``start_year`` rounded down to a multiple of ten; unknown years skipped)."""
    titles, stops = _inputs(spark, data_dir)
    dated = titles.filter(F.col("start_year").isNotNull()).withColumn(
        "decade", (F.floor(F.col("start_year") / 10) * 10).cast("int")
    )
    counts = kw.title_keyword_counts(dated, kw.stop_word_union(stops), ("movie", "short"), group="decade")
    return kw.top_keywords_by_group(counts, "decade", k)


# Expected-result SQL (DuckDB dialect) stating what the title jobs return, over
# tables registered under their own names.  Used to test the jobs.

TITLE_WORD_COUNTS_SQL = r"""
WITH words AS (
    SELECT lower(unnest(regexp_extract_all(primary_title, '[\p{L}\p{N}_'']+'))) AS word
    FROM titles
    WHERE title_type IN ('movie', 'short')
)
SELECT word, count(*)::BIGINT AS n
FROM words w
WHERE NOT EXISTS (
    SELECT 1 FROM stop_words s
    WHERE s.word = w.word AND s.lang IN ('en', 'de', 'es', 'fr', 'it')
)
GROUP BY word
"""

TITLE_KEYWORDS_TOP_SQL = f"""
SELECT rank, word, n FROM (
    SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
    FROM ({TITLE_WORD_COUNTS_SQL})
) WHERE rank <= 50
"""

TITLE_GENRE_WORD_COUNTS_SQL = r"""
WITH movie AS (
    SELECT primary_title, string_split(genres, ',') AS gs
    FROM titles
    WHERE title_type = 'movie' AND genres IS NOT NULL
),
words AS (
    SELECT gs, lower(unnest(regexp_extract_all(primary_title, '[\p{L}\p{N}_'']+'))) AS word
    FROM movie
),
kept AS (
    SELECT gs, word FROM words w
    WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = w.word)
),
pairs AS (SELECT unnest(gs) AS genre, word FROM kept)
SELECT genre, word, count(*)::BIGINT AS n
FROM pairs
WHERE genre <> ''
GROUP BY genre, word
"""

TITLE_KEYWORDS_BY_GENRE_SQL = f"""
SELECT genre, rank, word, n FROM (
    SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY n DESC, word))::INTEGER AS rank,
           word, n
    FROM ({TITLE_GENRE_WORD_COUNTS_SQL})
) WHERE rank <= 15
"""

STOP_WORD_UNION_SQL = """
SELECT DISTINCT word FROM stop_words
WHERE lang IN ('en', 'de', 'es', 'fr', 'it') AND word IS NOT NULL
"""

TITLE_KEYWORDS_BY_DECADE_SQL = r"""
WITH words AS (
    SELECT (floor(start_year / 10) * 10)::INTEGER AS decade,
           lower(unnest(regexp_extract_all(primary_title, '[\p{L}\p{N}_'']+'))) AS word
    FROM titles
    WHERE title_type IN ('movie', 'short') AND start_year IS NOT NULL
),
counts AS (
    SELECT decade, word, count(*)::BIGINT AS n
    FROM words w
    WHERE NOT EXISTS (
        SELECT 1 FROM stop_words s
        WHERE s.word = w.word AND s.lang IN ('en', 'de', 'es', 'fr', 'it')
    )
    GROUP BY decade, word
)
SELECT decade, rank, word, n FROM (
    SELECT decade, (row_number() OVER (PARTITION BY decade ORDER BY n DESC, word))::INTEGER AS rank,
           word, n
    FROM counts
) WHERE rank <= 15
"""

TITLE_TOKENS_SQL = r"""
WITH w AS (
    SELECT tconst, regexp_extract_all(primary_title, '[\p{L}\p{N}_'']+') AS ws FROM titles
)
SELECT tconst, pos::INTEGER AS pos, lower(ws[pos]) AS word
FROM (SELECT tconst, ws, generate_subscripts(ws, 1) AS pos FROM w)
"""

TITLE_CONTENT_WORDS_SQL = f"""
SELECT t.tconst, t.pos, t.word
FROM ({TITLE_TOKENS_SQL}) t JOIN titles USING (tconst)
WHERE titles.title_type IN ('movie', 'short')
  AND NOT EXISTS (
    SELECT 1 FROM stop_words s
    WHERE s.word = t.word AND s.lang IN ('en', 'de', 'es', 'fr', 'it')
  )
"""

TITLE_KEYWORDS_BY_TYPE_SQL = r"""
WITH words AS (
    SELECT title_type, lower(unnest(regexp_extract_all(primary_title, '[\p{L}\p{N}_'']+'))) AS word
    FROM titles
),
counts AS (
    SELECT title_type, word, count(*)::BIGINT AS n
    FROM words w
    WHERE NOT EXISTS (
        SELECT 1 FROM stop_words s
        WHERE s.word = w.word AND s.lang IN ('en', 'de', 'es', 'fr', 'it')
    )
    GROUP BY title_type, word
)
SELECT title_type, rank, word, n FROM (
    SELECT title_type, (row_number() OVER (PARTITION BY title_type ORDER BY n DESC, word))::INTEGER AS rank,
           word, n
    FROM counts
) WHERE rank <= 15
"""

TITLE_KEYWORDS_BY_GENRE_COMPAT_SQL = r"""
WITH movie AS (
    SELECT primary_title, regexp_extract_all(coalesce(genres, '\N'), '[\p{L}\p{N}_'']+') AS gs
    FROM titles WHERE title_type = 'movie'
),
words AS (
    SELECT gs, lower(unnest(regexp_extract_all(primary_title, '[\p{L}\p{N}_'']+'))) AS word FROM movie
),
kept AS (
    SELECT gs, word FROM words w WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = w.word)
),
counts AS (
    SELECT genre, word, count(*)::BIGINT AS n
    FROM (SELECT unnest(gs) AS genre, word FROM kept)
    GROUP BY genre, word
)
SELECT genre, rank, word, n FROM (
    SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY n DESC, word))::INTEGER AS rank, word, n
    FROM counts
) WHERE rank <= 15
"""

TITLE_KEYWORDS_REPORT_SQL = f"""
SELECT rank, n::VARCHAR || chr(9) || to_json(word) AS line FROM ({TITLE_KEYWORDS_TOP_SQL})
"""

TITLE_KEYWORDS_BY_GENRE_REPORT_SQL = f"""
SELECT genre, rank, '[' || to_json(genre) || ', ' || to_json(word) || ']' || chr(9) || n::VARCHAR AS line
FROM ({TITLE_KEYWORDS_BY_GENRE_SQL})
"""
