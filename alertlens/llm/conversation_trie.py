"""A prefix trie of conversations, built from whole sequences.

Every distinct sequence of first turns is a node; its conversations share
them, so a model has to read them only once. No tree is walked:

1. Conversations that are equal as a whole collapse into one sequence with a
   weight, the smallest conversation id and a list of all ids that end there.
2. Sequences that begin another one are dropped from the leaves by anti-join.
3. A node belongs to the sequence with the smallest id of those through it, so
   each sequence owns the nodes from some depth on. Weights, leaves and words
   are then sums over the prefixes of distinct sequences.

Turns travel as digests and word counts, never as texts, and one pass over
sorted turns extends each conversation's digest turn by turn, so a long
conversation needs no more memory than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm.mixing import WORD
from alertlens.llm.storage import stored

IDS_TOGETHER = 4096
PREFIXES = "conv_id long, depth long, node binary, parent binary, words long, before long, ended boolean"
_ARROW = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                    ("words", pa.int64()), ("before", pa.int64()), ("ended", pa.bool_())])


class Trie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each start of each conversation, from turns in order; a row
    without a digest opens a conversation."""
    turns = chain.from_iterable(zip(*(b.column(n).to_pylist() for n in ("conv_id", "digest", "words"))) for b in batches)
    rows, last = [], None
    for conv, digest, words in chain(turns, [(None, None, 0)]):
        if last:
            rows.append((*last, digest is None))
        if len(rows) >= 8192 or conv is None:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(_ARROW), _ARROW)],
                                             schema=_ARROW)
            rows = []
        if digest is None:
            last = (conv, 0, bytes(16), None, 0, 0)
        else:
            _, depth, node, _, latest, before = last
            last = (conv, depth + 1, blake2b(node + digest, digest_size=16).digest(), node, words, before + latest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    ``nodes`` has one row per distinct sequence of first turns: ``node`` and
    ``parent`` (digests), ``conv_id`` and ``parent_conv_id`` (the smallest
    conversation that starts with it), ``depth`` in turns, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens``: the words, in the node
    and all below it, that conversations share with an earlier one. ``ends``
    lists the conversations that end at a ``node``: ``conv_ids`` in ascending
    order, in parts of bounded length ordered by ``part``.

    Turns go by ``turn``, nulls first; ties have a fixed order that only role
    and text decide. A null role or text is an empty one. Repeated rows are
    turns of their own. Turns without a conv_id take no part. ``conversations``
    (conv_id) adds ids that may have no turns; these end at the root.
    """
    own = turns.where("conv_id is not null")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256))
    opened = own.select("conv_id")
    if conversations is not None:
        opened = opened.union(conversations.where("conv_id is not null").select("conv_id"))
    said = own.select("conv_id", F.lit(1).alias("place"), "turn", digest.alias("digest"),
                      F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = said.unionByName(opened.distinct().withColumn("place", F.lit(0)), allowMissingColumns=True)
    prefixes = stored(rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "turn", "digest")
                      .select("conv_id", "digest", "words").mapInArrow(_prefixes, PREFIXES), "prefixes")

    whole = prefixes.where("ended")
    sequences = whole.groupBy("node").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("weight"), F.first("depth").alias("length"),
        F.first(F.col("before") + F.col("words")).alias("total"))
    shared = prefixes.join(sequences.withColumnRenamed("node", "end"), F.col("conv_id") == F.col("first")).drop("conv_id")
    leaves = sequences.join(shared.where("depth < length").select("node").distinct(), "node", "left_anti").select(
        F.col("first").alias("conv_id"), F.lit(1).alias("leaf"))

    owners = stored(shared.groupBy("node").agg(F.min(F.struct("first", "depth", "before")).alias("owner")), "owners")
    owned = owners.groupBy(F.col("owner.first").alias("conv_id")).agg(
        F.min(F.struct("owner.depth", "owner.before")).alias("own"))
    known = shared.withColumnRenamed("first", "conv_id").join(owned, "conv_id", "left").join(leaves, "conv_id", "left")
    # A sequence that owns nothing shares all its words.
    own_depth = F.coalesce("own.depth", F.col("length") + 1)
    own_words = F.col("total") - F.when(F.col("depth") >= own_depth, F.col("before")).otherwise(F.coalesce("own.before", "total"))
    nodes = known.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("weight").alias("n_convs"),
        F.count_if((F.col("depth") < F.col("length")) & (own_depth <= F.col("depth") + 1)).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before")) - own_words).alias("saved_tokens"))
    parents = owners.select(F.col("node").alias("parent"), F.col("owner.first").alias("parent_conv_id"))
    ends = whole.groupBy("node", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    return Trie(nodes.join(parents, "parent", "left"), ends)
