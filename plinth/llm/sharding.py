"""Equal-sized shards in key order by a histogram sort.

The sort looks for the key values that divide the corpus into shards of equal bytes.  It
counts exact bytes below candidate boundaries in one distributed aggregation, keeps for each
wanted boundary the interval it falls into, probes that interval again with finer candidates,
and stops when every boundary is within a tolerance.  Only then do the rows move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.storage import stored
from plinth.sources.tables import load_table

ROW_OVERHEAD_BYTES = 16
SHARDS = 40
TOLERANCE = 0.002      # of a shard's share, for each boundary
PROBE_BITS = 10        # 1,024 candidates per boundary and round
WHOLE_TEXTS = 0.05     # of a shard's share: how far a boundary moves to keep equal texts together
LANE_ROWS = 50_000
_KEY_BITS = 128        # text fingerprint, then row fingerprint


def _words(value: int) -> tuple[int, int]:
    """A 128-bit key as two signed 64-bit numbers that sort like it."""
    return (value >> 64) - (1 << 63), (value & (1 << 64) - 1) - (1 << 63)


def _at_least(high: Column, low: Column, bound: int) -> Column:
    top, rest = _words(bound)
    return (high > F.lit(top)) | ((high == F.lit(top)) & (low >= F.lit(rest)))


def _digit(high: Column, low: Column, done: int, bits: int) -> Column:
    """The ``bits`` bits of the key that follow its first ``done`` bits."""
    column, skipped = (high, done) if done < 64 else (low, done - 64)
    # Flipping the sign bit turns signed order into unsigned bit order.
    raw = column.bitwiseXOR(F.lit(-(1 << 63)))
    return F.shiftrightunsigned(raw, 64 - skipped - bits).bitwiseAND(F.lit((1 << bits) - 1))


def find_splitters(keys: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """The ``parts - 1`` keys that cut ``keys`` (k_high, k_low, size) into equal total sizes.

    Each round is one aggregation with at most ``parts * 2**PROBE_BITS`` result rows.  A
    boundary is final when the size below it is within ``tolerance`` of a part's share, or
    when its interval holds a single key, whose rows cannot be told apart.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    if not total or parts < 2:
        return [0] * (parts - 1) if parts > 1 else []
    wanted = [total * (i + 1) / parts for i in range(parts - 1)]
    slack = tolerance * total / parts
    found: dict[int, int] = {}
    open_at = {i: (0, 0) for i in range(parts - 1)}      # boundary -> (prefix, size below it)
    high, low, done = F.col("k_high"), F.col("k_low"), 0
    one_key = (F.min(high) == F.max(high)) & (F.min(low) == F.max(low))
    while open_at:
        bits = min(PROBE_BITS, (64 if done < 64 else _KEY_BITS) - done)
        prefixes = sorted({prefix for prefix, _ in open_at.values()})
        width = 1 << (_KEY_BITS - done)
        rank = F.lit(None).cast("int")
        for i, prefix in enumerate(prefixes):
            inside = _at_least(high, low, prefix * width)
            if (prefix + 1) * width < 1 << _KEY_BITS:
                inside &= ~_at_least(high, low, (prefix + 1) * width)
            rank = F.when(inside, i).otherwise(rank)
        counted = (keys.withColumn("rank", rank).filter("rank is not null")
                   .groupBy("rank", _digit(high, low, done, bits).alias("digit"))
                   .agg(F.sum("size").alias("size"), one_key.alias("single")).collect())
        sizes: dict[int, dict[int, int]] = {}
        for row in counted:
            sizes.setdefault(prefixes[row["rank"]], {})[row["digit"]] = row["size"]
        single = {(prefixes[row["rank"]], row["digit"]) for row in counted if row["single"]}
        done += bits
        width >>= bits
        still = {}
        for i, (prefix, below) in open_at.items():
            for digit, size in sorted(sizes[prefix].items()):
                if below + size >= wanted[i]:
                    break
                below += size
            key = (prefix << bits) + digit
            before, after = wanted[i] - below, below + size - wanted[i]
            if min(before, after) <= slack or (prefix, digit) in single:
                found[i] = (key if before <= after else key + 1) * width
            else:
                still[i] = (key, below)
        open_at = still
    return [found[i] for i in range(parts - 1)]


def keep_texts_whole(keys: DataFrame, bounds: list[int], most: float = WHOLE_TEXTS) -> list[int]:
    """Move boundaries that cut a group of equal texts to the nearer edge of the group.

    A boundary stays where it is if it would move by more than ``most`` of a shard, or if
    others cut the same group.
    """
    tops = [bound >> 64 for bound in bounds]
    cut = {_words(bound)[0]: (at, _words(bound)[1]) for at, bound in enumerate(bounds)
           if bound % (1 << 64) and tops.count(bound >> 64) == 1}
    if not cut:
        return bounds
    total = keys.agg(F.sum("size")).first()[0]
    limit = F.lit(None).cast("long")
    for top, (_, low) in cut.items():
        limit = F.when(F.col("k_high") == F.lit(top), F.lit(low)).otherwise(limit)
    below = F.sum(F.when(F.col("k_low") < F.col("limit"), F.col("size")).otherwise(0))
    groups = (keys.withColumn("limit", limit).filter("limit is not null")
              .groupBy("k_high").agg(below.alias("below"), F.sum("size").alias("size")).collect())
    moved = list(bounds)
    for group in groups:
        at = cut[group["k_high"]][0]
        before, after = group["below"], group["size"] - group["below"]
        if min(before, after) <= most * total / (len(bounds) + 1):
            moved[at] = (tops[at] + (before > after)) << 64
    return moved


def shard_documents(docs: DataFrame, shards: int = SHARDS, text: str = "text",
                    row_id: str = "doc_id", tolerance: float = TOLERANCE,
                    whole_texts: float = WHOLE_TEXTS) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0).

    The size of a row is its text's UTF-8 bytes plus 16; a null text has none.  Rows are
    ordered by a fingerprint of their text and then of their id, so equal texts lie together
    and share a shard unless the group is so large that a boundary has to fall inside it.  Shards
    hold equal bytes up to the tolerance, the length of one row and, where a boundary moves for a
    group, ``whole_texts`` of a shard (0: boundaries stay).  Rows equal in text and id count as one unit.
    Columns of ``docs`` named like an added column are replaced.  An empty table gives no rows.

    Slots are dealt in lanes: rows of a shard are spread over lanes by their fingerprint and
    numbered within each, so that no task has to hold a whole shard.
    """
    own = {name: F.col(f"c{i}") for i, name in enumerate(docs.columns)}
    body = own[text].cast("string")
    keyed = (docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
             .withColumn("size", (F.coalesce(F.octet_length(body), F.lit(0))
                                  + ROW_OVERHEAD_BYTES).cast("long"))
             .withColumn("k_high", F.xxhash64(body))
             .withColumn("k_low", F.xxhash64(own[row_id], F.lit("row"), body)))
    keys = stored(keyed.select("k_high", "k_low", "size"), "shard-keys")
    shard = F.lit(0)
    for bound in keep_texts_whole(keys, find_splitters(keys, shards, tolerance), whole_texts):
        if bound < 1 << _KEY_BITS:  # else no row lies above the boundary
            shard = shard + _at_least(F.col("k_high"), F.col("k_low"), bound).cast("int")
    lanes = max(1, keys.count() // (shards * LANE_ROWS))
    lane = F.pmod(F.col("k_low"), F.lit(lanes)).cast("int")
    so_far = F.sum("n").over(Window.partitionBy("shard").orderBy("lane"))
    starts = (keys.groupBy(shard.alias("shard"), lane.alias("lane")).agg(F.count("*").alias("n"))
              .select("shard", "lane", (so_far - F.col("n")).alias("start")))
    order = Window.partitionBy("shard", "lane").orderBy("k_high", "k_low")
    placed = (keyed.withColumn("shard", shard).withColumn("lane", lane)
              .withColumn("place", F.row_number().over(order) - 1)
              .join(starts, ["shard", "lane"])
              .withColumn("slot", (F.col("start") + F.col("place")).cast("long")))
    added = ("size", "shard", "slot")
    return placed.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)
                           if c not in added), *added)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes when the corpus is cut into 40 shards of equal bytes."""
    sharded = shard_documents(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return sharded.select(
        "doc_id", "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
