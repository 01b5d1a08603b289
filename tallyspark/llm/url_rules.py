"""Allow or block pages by their address: given rules first, then combinations of words learned from labels."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.joins import bounded_broadcast
from tallyspark.session import materialize

BLOCKED, ALLOWED = " block", " allow"

#: Made-up URLs of sites for gambling, adult content, pills, quick loans, pirated software and ad tracking.
UNWANTED_URLS = """
http://casino-palace.example/slots
http://royal-casino.example/bonus
http://casino.example/roulette
http://lucky-casino.example/free/spins
http://online-poker.example/casino
http://poker-night.example/jackpot
http://poker.example/win/money
http://video-poker.example/bonus
http://big-slots.example/jackpot
http://mega-slots.example/free/spins
http://slots.example/win
http://jackpot-city.example/bonus
http://free-bets.example/football
http://bets.example/horses
http://sports-bets.example/bonus
http://best-bets.example/odds
http://betting-tips.example/odds
http://betting.example/football
http://sports-betting.example/win
http://adult-chat.example/live
http://adult.example/videos
http://adult-dating.example/free
http://best-adult.example/pictures
http://free-porn.example/videos
http://porn.example/live
http://porn-tube.example/pictures
http://xxx-tube.example/videos
http://xxx.example/live
http://xxx-pictures.example/free
http://escort-city.example/girls
http://escort.example/london
http://escort-service.example/night
http://cheap-viagra.example/order
http://viagra.example/online
http://buy-viagra.example/pills
http://cheap-pills.example/order
http://buy-pills.example/online
http://payday-loans.example/fast
http://payday.example/money
http://fast-payday.example/online
http://warez-world.example/download
http://warez.example/games
http://free-warez.example/music
http://keygen.example/download
http://keygen-archive.example/windows
http://games-keygen.example/free
http://ads-track.example/click
http://track-ads.example/pixel
http://ads.example/track/banner
http://ads-server.example/click/banner
http://popup-ads.example/click
http://click-ads.example/pixel
"""

#: Made-up URLs of sites to keep; they share words with the others that tell nothing by themselves.
WANTED_URLS = """
http://free-software.example/download/windows
http://free-books.example/download
http://free-music.example/live
http://museum.example/free/night
http://city-news.example/live/videos
http://city-news.example/football/odds
http://football.example/win/cup
http://sports.example/football/horses
http://sports.example/tips/running
http://track-and-field.example/sports
http://parcel.example/track/order
http://railway.example/track/works
http://small-ads.example/bicycles
http://town-paper.example/ads/jobs
http://school-paper.example/ads/books
http://money-advice.example/loans
http://bank.example/online/loans
http://bank.example/bonus/money
http://shop.example/buy/online/order
http://shop.example/cheap/fast/service
http://shop.example/cheap/shoes/order
http://video-games.example/best/online
http://board-games.example/night/lucky
http://photo.example/pictures/girls/school
http://photo.example/pictures/london/royal
http://palace.example/royal/big
http://archive.example/server/pixel
http://manual.example/click/banner/popup
http://chat-help.example/service
http://dating-of-rocks.example/world
http://tube-map.example/london/city
http://history.example/mega/roulette
http://weather.example/tips/spins
"""


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL: what follows ``://`` up to a slash, question mark, hash sign or the end."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash sign or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_by_rules(url: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the rules (verdict, host, path) that fits a URL, as a struct ``rule, verdict``, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        named = F.endswith(F.concat(F.lit("."), host_of(url)), F.lit("." + host))
        given = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(named & F.startswith(path_of(url), F.lit(path)), given).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """The different words of a URL's host, path and query, without numbers."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"(?s)^.*?://", "")
    return F.filter(F.array_distinct(F.split(rest, r"[^\p{L}\p{N}]+")), lambda x: x.rlike(r"\p{L}"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The URLs listed above as ``url, blocked``, for use where no larger table of labelled URLs is at hand."""

    def rows(urls: str, blocked: bool) -> DataFrame:
        return spark.range(1).select(F.explode(F.split(F.lit(urls.strip()), "\n")).alias("url"), F.lit(blocked).alias("blocked"))

    return rows(UNWANTED_URLS, True).union(rows(WANTED_URLS, False))


def mine_rules(labelled: DataFrame, least_support: float, least_confidence: float) -> DataFrame:
    """Word sets that go with blocked URLs: ``words, confidence`` and ``word``, the rarest of them.

    ``labelled`` has ``url`` and ``blocked``.  A set is dropped if a part of it
    predicts as well.
    """
    label = F.when(F.col("blocked"), BLOCKED).otherwise(ALLOWED)
    items = labelled.where(F.col("blocked").isNotNull())
    items = items.select(F.array_append(url_tokens(F.col("url")), label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(items)
    found = model.associationRules.where(F.col("consequent")[0] == BLOCKED)
    rules = materialize(found.select(F.array_sort("antecedent").alias("words"), "confidence"))

    single = rules.select("words", "confidence", F.explode("words").alias("word"))
    part = single.select("word", F.col("words").alias("part"), F.col("confidence").alias("least"))
    implied = single.join(part, "word").where(
        (F.size("part") < F.size("words"))
        & (F.col("least") >= F.col("confidence"))
        & (F.size(F.array_except("part", "words")) == 0)
    )
    alone = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("word"), "freq")
    rarest = F.min_by("word", F.struct("freq", "word")).alias("word")
    kept = single.join(implied.select("words").distinct(), "words", "left_anti")
    return kept.join(alone, "word").groupBy("words", "confidence").agg(rarest)


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    labelled: DataFrame,
    url_col: str = "url",
    least_support: float = 0.001,
    least_confidence: float = 0.9,
) -> DataFrame:
    """Adds ``judged`` to each page: its host, path, the given rule that fits, if any, and the verdict.

    Pages that no given rule fits are blocked if their URL holds all words of a
    mined set, else allowed.  Each set is indexed under its rarest word, so a
    URL is compared only with sets that it shares that word with.

    A null URL, or one without ``://``, has an empty host and path; a null one
    is allowed.  Without labelled rows nothing is mined.  Rows and columns stay,
    but for a column named ``judged``, which is replaced.
    """
    index = materialize(mine_rules(labelled, least_support, least_confidence))
    urls = pages.select(F.col(url_col).alias("_url")).where(F.col("_url").isNotNull()).distinct()
    found = urls.select("_url", url_tokens(F.col("_url")).alias("tokens"))
    found = found.select("_url", "tokens", F.explode_outer("tokens").alias("word")).join(bounded_broadcast(index), "word")
    blocked = found.where(F.size(F.array_except("words", "tokens")) == 0).select("_url").distinct()
    blocked = blocked.withColumn("_mined", F.lit("block"))

    joined = pages.join(blocked, pages[url_col] == blocked["_url"], "left")
    url, given = pages[url_col], judge_by_rules(pages[url_col], rules)
    judged = F.struct(
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        given["rule"].alias("rule"),
        F.coalesce(given["verdict"], blocked["_mined"], F.lit("allow")).alias("verdict"),
    )
    return joined.select(*(pages[c] for c in pages.columns if c != "judged"), judged.alias("judged"))
