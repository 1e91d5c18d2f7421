"""Audience lists: ``ca_id|client<TAB>client...[|extra]``, one list per line.

A line needs a second pipe field once trailing empty fields are dropped;
the client list splits on tabs, again dropping trailing empty entries, so an
all-tab list is empty while an empty field is one empty client.  Nothing is
trimmed and ids compare as strings.  An id may have many lines and a client
may be listed several times; every listing counts (bag semantics).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.fields import java_split, require
from viewpulse.operators.pairs import PAIRS_TOGETHER, item_pairs_within_groups, pair_totals, weighted_items
from viewpulse.sources.workspace import materialize, tasks_for, written


def with_audience_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``ca_id``, ``clients`` and ``valid`` to every line, never failing."""
    parts = java_split(value, "|")
    staged = lines.withColumn("_parts", parts)
    p = F.col("_parts")
    valid = F.coalesce(F.size(p) >= 2, F.lit(False))
    return (
        staged.withColumn("valid", valid)
        .withColumn("ca_id", F.get(p, 0))
        .withColumn("clients", F.when(F.col("valid"), java_split(F.get(p, 1), "\t")))
        .drop("_parts")
    )


def _line_ref(value: str) -> Column:
    # Only the line itself: naming lineage columns here would make every scan
    # read them.  The validation jobs report locations of bad lines.
    return F.concat(F.lit("malformed audience line: '"), F.coalesce(F.substring(F.col(value), 1, 200), F.lit("<null>")), F.lit("'"))


def parse_audiences(lines: DataFrame, value: str = "value") -> DataFrame:
    """``ca_id, clients`` (plus the input's other columns) for every line;
    the job fails on the first line without a client field."""
    fields = with_audience_fields(lines, value)
    return require(fields, F.col("valid"), _line_ref(value)).drop("valid", value)


def audience_edges(audiences: DataFrame) -> DataFrame:
    """One ``(client, ca_id)`` row per list entry, repeats kept."""
    return audiences.select(F.explode("clients").alias("client"), "ca_id")


def listings(audiences: DataFrame) -> DataFrame:
    """``(client, ca_id, m)``: m = how often the client is listed under the id."""
    return weighted_items(audience_edges(audiences), "client", "ca_id", "m")


def distinct_listings(audiences: DataFrame) -> DataFrame:
    """``(client, ca_id, m = 1)``: set membership, repeats collapsed."""
    return listings(audiences).withColumn("m", F.lit(1).cast("bigint"))


def common_pairs(audiences: DataFrame) -> DataFrame:
    """``(ca_id_1, ca_id_2, total)`` for ids a < b sharing clients, with
    total = sum over clients of m(c, a) * m(c, b)."""
    return pair_totals(listings(audiences), "client", "ca_id", "m")


def client_pairs(audiences: DataFrame) -> DataFrame:
    """``(client, ca_id_1, ca_id_2)``: one row per two listings of a client
    under ids a < b, i.e. m(c, a) * m(c, b) rows per client and pair."""
    pairs = item_pairs_within_groups(listings(audiences), "client", "ca_id", "m")
    # One side after the other, so that no array has m_1 * m_2 entries.
    for times in ("m_1", "m_2"):
        pairs = pairs.withColumn("_n", F.explode(F.sequence(F.lit(1).cast("bigint"), times)))
    return pairs.select("client", "ca_id_1", "ca_id_2")


def shared_clients(audiences: DataFrame) -> DataFrame:
    """``(ca_id_1, ca_id_2, shared)``: distinct clients both ids list."""
    return pair_totals(distinct_listings(audiences), "client", "ca_id", "m", total="shared")


def jaccard_pairs(audiences: DataFrame) -> DataFrame:
    """Jaccard similarity of the client sets of ids that share a client."""
    members = materialize(listings(audiences).withColumn("m", F.lit(1).cast("bigint")))
    shared = pair_totals(members, "client", "ca_id", "m", total="shared", materialized=True)
    sizes = members.groupBy("ca_id").agg(F.count(F.lit(1)).alias("size"))
    s1 = sizes.select(F.col("ca_id").alias("ca_id_1"), F.col("size").alias("_s1"))
    s2 = sizes.select(F.col("ca_id").alias("ca_id_2"), F.col("size").alias("_s2"))
    union = F.col("_s1") + F.col("_s2") - F.col("shared")
    return (
        shared.join(s1, "ca_id_1").join(s2, "ca_id_2")
        .select("ca_id_1", "ca_id_2", "shared", union.cast("bigint").alias("union_size"))
        .withColumn("jaccard", F.col("shared") / F.col("union_size"))
    )


def symmetric(pairs: DataFrame, total: str = "total") -> DataFrame:
    """Both directions of every pair: ``(ca_id, other_id, total)``, in one
    pass over ``pairs`` (a union of two selects would compute it twice)."""
    both = F.array(
        F.struct(F.col("ca_id_1").alias("ca_id"), F.col("ca_id_2").alias("other_id")),
        F.struct(F.col("ca_id_2").alias("ca_id"), F.col("ca_id_1").alias("other_id")),
    )
    return pairs.select(F.explode(both).alias("_d"), total).select("_d.ca_id", "_d.other_id", total)


def audience_sizes(audiences: DataFrame) -> DataFrame:
    """Per id: its lines, list entries (repeats kept) and distinct clients."""
    per_line = audiences.groupBy("ca_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size("clients")).cast("bigint").alias("entries")
    )
    distinct = listings(audiences).groupBy("ca_id").agg(F.count(F.lit(1)).alias("clients"))
    return per_line.join(distinct, "ca_id", "left").select(
        "ca_id", "lines", "entries", F.coalesce(F.col("clients"), F.lit(0)).cast("bigint").alias("clients")
    )


def channel_profile(edges: DataFrame, views: DataFrame, block: int = 10_000) -> DataFrame:
    """``ca_id, channel, viewers, audience_viewers, affinity`` from edges
    ``(client, ca_id)`` and views ``(client, channel)``; repeats change nothing.

    ``viewers`` counts the id's clients on the channel, ``audience_viewers``
    those on any, and ``affinity`` divides their share by the share of all
    viewing clients who are on the channel.  Tasks follow the number of pairs of
    a listing and a channel, which bounds the counts that each one holds.
    """
    views = written(views.distinct(), "channel-profile")
    clients = written(views.groupBy("client").agg(F.count(F.lit(1)).alias("_channels")), "channel-profile")
    listed = written(edges.distinct().join(clients, "client"), "channel-profile")
    everyone = views.groupBy("channel").agg(F.count(F.lit(1)).alias("_on_channel"))
    n_viewers = clients.count()
    tasks = tasks_for(views.sparkSession, listed.agg(F.sum("_channels")).first()[0] or 0, PAIRS_TOGETHER)
    # An id with very many pairs of a client and a channel is counted in several tasks, by channel.
    audiences = listed.groupBy("ca_id").agg(
        F.count(F.lit(1)).alias("audience_viewers"), F.ceil(F.sum("_channels") / F.lit(PAIRS_TOGETHER)).cast("int").alias("_slices"))
    # A client under very many ids meets its channels in several tasks.
    parts = (listed.groupBy("client").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("_parts")).where("_parts > 1"))
    in_parts = F.coalesce("_parts", F.lit(1))
    dealt = listed.join(audiences, "ca_id").join(parts, "client", "left").select(
        "client", "ca_id", "audience_viewers", "_slices", F.pmod(F.xxhash64("ca_id"), in_parts).cast("int").alias("_part"))
    shown = views.join(parts, "client", "left").select("client", "channel", F.explode(F.sequence(F.lit(0), in_parts - 1)).alias("_part"))
    key = ["client", "_part"]
    pairs = dealt.repartition(tasks, *key).join(shown.repartition(tasks, *key), key).select(
        "ca_id", "audience_viewers", F.pmod(F.xxhash64("channel"), "_slices").cast("int").alias("_slice"), "channel")
    # Counting before they are dealt would fill the tasks' memory and merge few pairs.
    met = pairs.repartition(tasks, "ca_id", "_slice").groupBy("ca_id", "audience_viewers", "_slice", "channel").agg(F.count(F.lit(1)).alias("viewers"))
    share = F.col("viewers") / F.col("audience_viewers")
    return met.join(everyone, "channel").select(
        "ca_id", "channel", "viewers", "audience_viewers", (share / (F.col("_on_channel") / F.lit(n_viewers))).alias("affinity"))
