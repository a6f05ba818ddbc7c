"""Live-stream reports: host leaderboards, gold totals and gift statistics.

Inputs are the session lines (``live_sessions``) and gift lines
(``gift_records``) as the apps log them: every field is text except a few
counters, and gold is an integer written as text.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.numbers import int_from_text, unix_day
from riverbed.operators import gifts as g
from riverbed.operators.ranking import format_ranking, rank_within, top_n_per_group
from riverbed.sources.tables import read_table

#: About how many pairs of hosts with a common sender one task builds or counts.
PAIRS_PER_TASK = 500_000


def _by_gold():
    """Gold descending, then uid ascending: unique ranks per group."""
    return (F.col("gold").desc(), F.col("uid").asc())


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "live_sessions")


def _gifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gift_records")


# --- typed reads -----------------------------------------------------------------

def read_live_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session lines with start/end times and share counts read as integers."""
    return g.typed_sessions(_sessions(spark, tables_dir))


def read_gift_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gift lines with the gold text turned into ``gold_amount`` and a ``gold_ok`` flag."""
    return g.typed_gifts(_gifts(spark, tables_dir))


def invalid_gold_count(gifts: DataFrame) -> DataFrame:
    """One row: how many gift lines carry gold that is not a valid amount."""
    return g.invalid_gold_lines(gifts).agg(F.count(F.lit(1)).alias("invalid_gold"))


# --- the leaderboard and its steps ---------------------------------------------------

def _host_gold(sessions: DataFrame, gifts: DataFrame) -> DataFrame:
    return g.host_totals(g.join_sessions(g.session_totals(gifts), sessions))


def session_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid gold and valid gift lines per session id, sessions without a line included."""
    return g.session_totals(_gifts(spark, tables_dir))


def session_host_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session line with its gift total; a repeated line repeats its row."""
    joined = g.join_sessions(g.session_totals(_gifts(spark, tables_dir)), _sessions(spark, tables_dir))
    return joined.select("vid", "uid", "area", "gold")


def host_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold and joined session lines per (host, area); NULL area is its own group."""
    return _host_gold(_sessions(spark, tables_dir), _gifts(spark, tables_dir))


def host_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host ranked within its area by gold, ties broken by uid."""
    totals = host_gold(spark, tables_dir).where(F.col("area").isNotNull())
    return rank_within(totals, ["area"], _by_gold()).select("area", "uid", "gold", "rank")


def top_hosts(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """At most ``n`` hosts per area, as rows."""
    totals = host_gold(spark, tables_dir).where(F.col("area").isNotNull())
    return top_n_per_group(totals, ["area"], _by_gold(), n).select("area", "rank", "uid", "gold")


def leaderboard(sessions: DataFrame, gifts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` hosts per area as one ``uid:gold,uid:gold,...`` text per area."""
    totals = _host_gold(sessions, gifts).where(F.col("area").isNotNull())
    top = top_n_per_group(totals, ["area"], _by_gold(), n)
    return format_ranking(top, ["area"], F.concat_ws(":", "uid", F.col("gold").cast("string")))


def host_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three hosts per area by total gift gold, one ranked text per area."""
    return leaderboard(_sessions(spark, tables_dir), _gifts(spark, tables_dir))


def write_leaderboard(board: DataFrame, path: str) -> None:
    """Write ``area<TAB>top_n`` text lines, one per area; the target must not exist."""
    (board.select(F.concat_ws("\t", "area", "top_n").alias("value"))
     .write.mode("errorifexists").text(path))


def leaderboard_job(spark: SparkSession, sessions_path: str, gifts_path: str, out_path: str,
                    n: int = 3, on_malformed: str = "fail") -> DataFrame:
    """The leaderboard over JSON-lines logs, written as tab-separated text.

    Both inputs are read with an all-text schema, so ``"10"`` stays text until
    the gold rule reads it.  Malformed lines fail the job, or with
    ``on_malformed="report"`` are written beside the output and skipped.
    """
    from riverbed.sources.jsonlines import read_json_lines

    sessions = read_json_lines(spark, sessions_path,
                               ["vid", "uid", "area", "status", "start_time", "end_time",
                                "watch_num", "share_num", "type"],
                               on_malformed=on_malformed, report_path=f"{out_path}_bad_sessions")
    gifts = read_json_lines(spark, gifts_path,
                            ["uid", "vid", "good_id", "gold", "timestamp", "type"],
                            on_malformed=on_malformed, report_path=f"{out_path}_bad_gifts")
    board = leaderboard(sessions, gifts, n)
    write_leaderboard(board, out_path)
    return spark.read.text(out_path)


# --- simple per-gift and global reports ---------------------------------------------

def total_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total of valid gold (NULL when none) and the number of valid gift lines."""
    return g.valid_gifts(_gifts(spark, tables_dir)).agg(
        F.sum("gold").alias("total"), F.count(F.lit(1)).alias("gifts"))


def gold_doubled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gift line with twice its valid gold (NULL when invalid or on overflow)."""
    gifts = _gifts(spark, tables_dir)
    return gifts.select("vid", F.try_multiply(int_from_text("gold"), F.lit(2).cast("bigint"))
                        .alias("doubled"))


def even_gold_gifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gift lines whose valid gold is even."""
    gifts = g.valid_gifts(_gifts(spark, tables_dir))
    return gifts.where(F.col("gold") % 2 == 0).select("uid", "vid", F.col("gold").alias("gold_amount"))


def host_watchlist_gold(spark: SparkSession, tables_dir: str, uids: Sequence[str]) -> DataFrame:
    """Gold and area count for a caller-supplied list of host uids.

    The list is small and local; it is turned into a DataFrame, deduplicated and
    pushed into the session scan as an ``IN`` filter, so only watched hosts'
    sessions reach the join.  Listed hosts without sessions get gold 0.
    """
    wanted = sorted(set(uids))
    watch = spark.createDataFrame([(u,) for u in wanted], "uid string")
    sessions = _sessions(spark, tables_dir).where(F.col("uid").isin(wanted))
    gifts = _gifts(spark, tables_dir).join(sessions.select("vid").distinct(), "vid", "left_semi")
    per_host = (_host_gold(sessions, gifts).groupBy("uid")
                .agg(F.sum("gold").alias("gold"), F.count(F.lit(1)).alias("areas")))
    return (F.broadcast(watch).join(per_host, "uid", "left")
            .select("uid", F.coalesce("gold", F.lit(0).cast("bigint")).alias("gold"),
                    F.coalesce("areas", F.lit(0).cast("bigint")).alias("areas")))


# --- daily and per-area reports ---------------------------------------------------------

def daily_host_leaderboard(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` hosts per area for each UTC day of gifts."""
    gifts = (_gifts(spark, tables_dir).where(F.col("timestamp").isNotNull())
             .withColumn("day", unix_day(F.col("timestamp"))))
    joined = g.join_sessions(g.session_totals(gifts, extra_keys=("day",)), _sessions(spark, tables_dir))
    totals = g.host_totals(joined, extra_keys=("day",)).where(F.col("area").isNotNull())
    return (top_n_per_group(totals, ["day", "area"], _by_gold(), n)
            .select("day", "area", "rank", "uid", "gold"))


def area_gold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold, gift lines, distinct senders, sessions and hosts per area."""
    sessions = _sessions(spark, tables_dir).distinct().select("vid", F.col("uid").alias("host"), "area")
    # Pre-aggregate per (session, sender) so the join and the distinct counts see fewer rows.
    per_sender = (g.valid_gifts(_gifts(spark, tables_dir))
                  .groupBy("vid", F.col("uid").alias("sender"))
                  .agg(F.sum("gold").alias("gold"), F.count(F.lit(1)).alias("gifts")))
    joined = per_sender.join(sessions, "vid", "inner")
    return joined.groupBy("area").agg(
        F.sum("gold").alias("gold"), F.sum("gifts").alias("gifts"),
        F.countDistinct("sender").alias("senders"), F.countDistinct("vid").alias("sessions"),
        F.countDistinct("host").alias("hosts"))


def top_senders_per_host(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` biggest gift senders of each host, by gold then sender id."""
    pairs = _sessions(spark, tables_dir).select("vid", F.col("uid").alias("host")).distinct()
    per_sender = (g.valid_gifts(_gifts(spark, tables_dir))
                  .groupBy("vid", F.col("uid").alias("sender")).agg(F.sum("gold").alias("gold")))
    totals = (per_sender.join(pairs, "vid", "inner")
              .groupBy("host", "sender").agg(F.sum("gold").alias("gold")))
    return (top_n_per_group(totals, ["host"], (F.col("gold").desc(), F.col("sender").asc()), n)
            .select("host", "rank", "sender", "gold"))


def session_duration_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session count, timed sessions and mean / longest duration in minutes per area."""
    s = _sessions(spark, tables_dir).distinct()
    start = int_from_text("start_time", signed=False)
    end = int_from_text("end_time", signed=False)
    dur = F.when(start.isNotNull() & end.isNotNull() & (end >= start), end - start)
    return (s.select("area", dur.alias("duration"))
            .groupBy("area").agg(
                F.count(F.lit(1)).alias("sessions"), F.count("duration").alias("timed"),
                (F.avg("duration") / 60.0).alias("avg_minutes"),
                (F.max("duration") / 60.0).alias("max_minutes")))


def peak_live_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most sessions of an area running at once on each day, and the first second with that many.

    Starts and ends are summed per second first.  A day is then added up on its own, on top of
    what still runs from the days before, so a task holds at most one row per second of a day.
    """
    start, end = int_from_text("start_time", signed=False), int_from_text("end_time", signed=False)
    timed = _sessions(spark, tables_dir).distinct().select("area", start.alias("start"), end.alias("end")).where("end > start")
    moves = F.explode(F.array(F.struct(F.col("start").alias("second"), F.lit(1).alias("begun"), F.lit(1).alias("change")),
                              F.struct(F.col("end").alias("second"), F.lit(0).alias("begun"), F.lit(-1).alias("change"))))
    seconds = (timed.select("area", moves.alias("move")).groupBy("area", "move.second")
               .agg(F.sum("move.begun").alias("begun"), F.sum("move.change").alias("change"))
               .withColumn("date", F.expr("second div 86400")))
    earlier = Window.partitionBy("area").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carried = (seconds.groupBy("area", "date").agg(F.sum("change").alias("change"))
               .select(F.col("area").alias("of_area"), F.col("date").alias("of_date"), F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    so_far = Window.partitionBy("area", "date").orderBy("second")
    running = (seconds.withColumn("running", F.sum("change").over(so_far)).where("begun > 0")
               .groupBy("area", "date").agg(F.min(F.struct((-F.col("running")).alias("back"), "second")).alias("top")))
    return (running.join(carried, F.col("area").eqNullSafe(F.col("of_area")) & (F.col("date") == F.col("of_date")))
            .select("area", F.date_from_unix_date(F.col("date").try_cast("int")).alias("day"),
                    (F.col("carried") - F.col("top.back")).alias("peak"), F.col("top.second").alias("peak_s")))


def gift_kind_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gift lines, valid lines, gold and distinct senders per gift kind."""
    gifts = _gifts(spark, tables_dir).withColumn("amount", int_from_text("gold"))
    return gifts.groupBy("good_id").agg(
        F.count(F.lit(1)).alias("gifts"), F.count("amount").alias("valid_gifts"),
        F.sum("amount").alias("gold"), F.countDistinct("uid").alias("senders"))


def orphan_gifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gifts whose session id is NULL or unknown, per session id."""
    known = _sessions(spark, tables_dir).select("vid").distinct()
    orphans = _gifts(spark, tables_dir).join(known, "vid", "left_anti")
    return (orphans.withColumn("amount", int_from_text("gold"))
            .groupBy("vid").agg(F.count(F.lit(1)).alias("gifts"), F.sum("amount").alias("gold")))


def bad_gold_gifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per distinct invalid gold text (NULL is its own group)."""
    bad = g.invalid_gold_lines(_gifts(spark, tables_dir))
    return bad.groupBy("gold").agg(F.count(F.lit(1)).alias("lines"))


def quarantine_bad_gold(gifts: DataFrame, path: str) -> None:
    """Write the gift lines with invalid gold, unchanged, to a quarantine folder."""
    g.invalid_gold_lines(gifts).write.mode("errorifexists").parquet(path)


def area_code_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area texts that differ from a known area only by case or spaces, with the gold they take from its board.

    A known area is a text in use without spaces and without letters a-z.
    """
    totals = g.session_totals(_gifts(spark, tables_dir)).select("vid", "gold")
    lines = _sessions(spark, tables_dir).where(F.col("area").isNotNull()).select("vid", "uid", "area")
    areas = (lines.join(totals, "vid", "left").groupBy("area")
             .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("uid").alias("hosts"),
                  F.coalesce(F.sum("gold"), F.lit(0)).alias("gold"))
             .withColumn("known_area", F.translate("area", ascii_lowercase + " ", ascii_uppercase)))
    spellings = Window.partitionBy("known_area")
    exact = (F.col("area") == F.col("known_area")) & (F.col("area") != "")
    return (areas.withColumns({"area_gold": F.sum("gold").over(spellings), "known": F.max(exact).over(spellings)})
            .where(F.col("known") & ~exact)
            .select(F.col("area").alias("written_area"), "known_area", "sessions", "hosts", "gold", "area_gold"))


def approx_gold_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of gift gold per area.

    ``percentile_approx`` keeps a mergeable quantile sketch per area, so the
    aggregation is partial on the map side; its rank error is 1/accuracy of
    the gift count.
    """
    pairs = (_sessions(spark, tables_dir).where(F.col("area").isNotNull())
             .select("vid", "area").distinct())
    joined = g.valid_gifts(_gifts(spark, tables_dir)).select("vid", "gold").join(pairs, "vid", "inner")
    q = F.percentile_approx("gold", [0.5, 0.99], accuracy)
    return (joined.groupBy("area").agg(F.count(F.lit(1)).alias("gifts"), q.alias("q"))
            .select("area", "gifts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


def related_hosts(spark: SparkSession, tables_dir: str, count: int = 10, split: int = 1000) -> DataFrame:
    """For each host the other hosts whose gift senders overlap most with its own.

    Hosts meet through the senders they share.  The hosts of a sender who supports more than
    ``split`` are cut into parts, each paired with all of them in a group of its own.  Two hosts are
    counted as one pair, and each brings its number of senders along.  A small table makes many
    pairs, so the number of tasks follows the pairs and not the size of what they are made from.
    """
    hosts = _sessions(spark, tables_dir).where("vid IS NOT NULL").select("vid", F.col("uid").alias("host")).distinct()
    gifts = _gifts(spark, tables_dir).where("vid IS NOT NULL").select("vid", F.col("uid").alias("sender")).distinct()
    supports = gifts.join(hosts, "vid").select("sender", "host").distinct().persist()
    supporters = supports.groupBy("host").agg(F.count("*").alias("n"))
    supported = supports.where("sender IS NOT NULL").groupBy("sender").agg(F.count("*").alias("n"))
    tasks = 1 + int((supported.agg(F.sum(F.col("n").cast("double") * F.col("n"))).first()[0] or 0) / 2 / PAIRS_PER_TASK)
    parts = supported.select("sender", F.ceil(F.col("n") / split).alias("parts")).where("parts > 1")
    dealt = supports.join(supporters, "host").join(parts, "sender", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    first = (dealt.select("sender", F.pmod(F.xxhash64("host"), "parts").alias("part"), F.col("host").alias("a"), F.col("n").alias("a_n"))
             .repartition(tasks, "sender", "part"))
    second = (dealt.select("sender", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                           F.col("host").alias("b"), F.col("n").alias("b_n")).repartition(tasks, "sender", "part"))
    pairs = (first.join(second, ["sender", "part"]).where("a < b").repartition(tasks, "a", "b")
             .groupBy("a", "b", "a_n", "b_n").agg(F.count("*").alias("common"))
             .withColumn("overlap", F.col("common") / (F.col("a_n") + F.col("b_n") - F.col("common"))))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("uid"), F.col("b").alias("related_uid")),
                                  F.struct(F.col("b").alias("uid"), F.col("a").alias("related_uid"))))
    related = pairs.select(both_ways.alias("hosts"), "common", "overlap").select("hosts.*", "common", "overlap")
    return (top_n_per_group(related, ["uid"], [F.desc("overlap"), F.asc("related_uid")], count)
            .select("uid", "rank", "related_uid", "common", "overlap"))
