"""Merkle tree manifest (Merkle 1987) with one root hash over all rows and per-row inclusion proofs.

The leaves of each source form a subtree, and the subtree roots (subroots) form the top-level tree.
Each inner node is stored as a record mapping its digest to its children. A leaf's address is the
digits of its source's rank followed by those of its own rank, which encodes its path from the root.

Proofs are built by traversing that path through the records and collecting sibling digests. Requests
with a common address prefix share one row. Only the final step runs once per leaf, so complete
proofs are never shuffled. Only row counts and offsets are aggregated by source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.names import as_column
from tabulab.operators.joins import lookup_join
from tabulab.operators.ordering import with_position
from tabulab.operators.reshape import stack
from tabulab.runtime import stage
from tabulab.sources.files import create_literal_df, read_table, write_table

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_HEAD_SCHEMA = "root string, fan_out int, source_digits int, depth int"
_RECORD_SCHEMA = "depth int, digest string, children array<string>"
_PATH_TYPE = "array<struct<before: array<string>, after: array<string>>>"
_TRAVERSAL_SCHEMA = f"address string, digest string, subroot string, path {_PATH_TYPE}"


def row_digest(columns: Sequence[Column | str] = LEAF_COLUMNS) -> Column:
    """Return the hex SHA-256 of the values, each encoded as '<byte length>:<string>', or '-' if null."""
    values = (as_column(column).cast("string") for column in columns)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def folded_root(leaf: Column | str = "leaf", proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest only for an unchanged row."""

    def hash_parent(digest: Column, siblings: Column) -> Column:
        return F.sha2(
            F.concat_ws("", siblings["before"], digest, siblings["after"]), 256
        )

    return F.aggregate(as_column(proof), as_column(leaf), hash_parent)


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as ``leaves`` with an ``address`` and inner node ``records`` by depth.

    An address has up to ``depth`` digits in base ``fan_out``. Its first ``source_digits`` digits
    identify a subroot.
    """

    leaves: DataFrame
    records: DataFrame
    root: str | None
    fan_out: int
    source_digits: int
    depth: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        columns: Sequence[str] = LEAF_COLUMNS,
        fan_out: int = 16,
        keep: Sequence[str] = (),
    ) -> Manifest:
        """Build a manifest over ``columns``. Leaves retain ``doc_id``, ``source`` and the ``keep`` columns.

        Sources are sorted bytewise and their leaves by ID, nulls first. Ties are broken by digest,
        and each duplicate row gets its own leaf. Until a tree is reduced to one node, each group of
        ``fan_out`` consecutive digests is hashed with SHA-256 into a parent; the last group may be
        smaller, even a single node. An empty table has no leaves and a root of None.
        """
        if not 2 <= fan_out <= 36:
            raise ValueError("A node must have between 2 and 36 children.")
        entry = F.struct("doc_id", "source", *map(as_column, keep)).withField(
            "leaf", row_digest(columns)
        )
        # Wrap the source in a struct to make it a null-safe join key.
        keys = [
            F.struct("source").alias("group"),
            F.monotonically_increasing_id().alias("copy"),
        ]
        hashed = stage(docs.select(entry.alias("entry"), *keys))
        entries, row_count = with_position(
            hashed, ["entry.source", "entry.doc_id", "entry.leaf", "copy"]
        )
        source_stats = entries.groupBy("group").agg(
            F.min("position").alias("first"), F.count("*").alias("size")
        )
        sources, source_count = with_position(stage(source_stats), ["group"])
        source_digits = (
            len(np.base_repr(source_count - 1, fan_out)) if source_count > 1 else 0
        )

        def encode_rank(rank: str, width: str | int) -> Column:
            return F.expr(f"lpad(conv({rank}, 10, {fan_out}), {width}, '0')")

        sources = sources.select(
            "group",
            "first",
            encode_rank("position", source_digits).alias("stem"),
            F.expr(f"if(size = 1, 0, length(conv(size - 1, 10, {fan_out}))) AS height"),
        )
        address = F.concat("stem", encode_rank("position - first", "height"))
        leaf_entry = F.col("entry").withField("address", address).alias("entry")
        leaves = stage(
            lookup_join(entries, sources, ["group"])
            .select(leaf_entry)
            .select("entry.*")
        )
        leaf_depths = {
            source_digits + row.height
            for row in sources.select("height").distinct().collect()
        }
        records = _build_inner_nodes(leaves, leaf_depths)
        root_df = (
            records.filter("depth = 0").select("digest")
            if row_count > 1
            else leaves.select("leaf")
        )
        root = root_df.first()[0] if row_count else None
        return cls(
            leaves, records, root, fan_out, source_digits, max(leaf_depths, default=0)
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Manifest:
        """Load a manifest written by ``save``."""
        leaves, records, metadata = (
            read_table(spark, directory, name) for name in ("leaves", "records", "head")
        )
        return cls(leaves, records, *metadata.first())

    def save(self, directory: str) -> None:
        """Write the Parquet tables ``leaves``, ``records`` and ``head`` (root hash and tree metadata)."""
        write_table(self.leaves, directory, "leaves")
        write_table(self.records, directory, "records")
        metadata = [(self.root, self.fan_out, self.source_digits, self.depth)]
        write_table(
            create_literal_df(self.leaves.sparkSession, metadata, _HEAD_SCHEMA),
            directory,
            "head",
        )

    def with_proofs(self, requests: DataFrame) -> DataFrame:
        """Add the ``subroot`` and ``proof`` for each ``address``; both are null if it is not in the tree.

        A proof has one entry per level, from the leaf up, holding the sibling digests ``before`` and
        ``after`` the node on the path.
        """
        spark = requests.sparkSession
        root_rows = [("", self.root, None if self.source_digits else self.root, [])]
        frontier = create_literal_df(spark, root_rows, _TRAVERSAL_SCHEMA)
        lookups = requests.select(F.struct("*").alias("request"), "address")
        if self.depth:
            parent_addresses = stage(
                lookups.select(_parent_address().alias("address")).distinct()
            )
            expanded_levels = []
            for depth in range(self.depth):
                level_records = self.records.filter(F.col("depth") == depth).drop(
                    "depth"
                )
                expanded_levels.append(
                    stage(frontier.join(level_records.hint("merge"), "digest"))
                )
                prefixes = parent_addresses.filter(
                    F.length("address") > depth
                ).selectExpr(f"left(address, {depth + 1})")
                frontier = self._step(
                    prefixes.toDF("address").distinct(), expanded_levels[-1]
                )
            resolved = self._step(lookups, stack(expanded_levels))
        else:
            resolved = lookups.join(frontier, "address", "left")
        proof_fields = {"subroot": F.col("subroot"), "proof": F.reverse("path")}
        request = F.col("request")
        for name, value in proof_fields.items():
            request = request.withField(
                name, F.when(F.col("digest").isNotNull(), value)
            )
        return resolved.select(request.alias("request")).select("request.*")

    def verify(self, requests: DataFrame, digest: Column | str = "leaf") -> DataFrame:
        """Apply ``with_proofs``, then add each ``digest``'s ``folded_root`` and a ``verified`` flag.

        Rows with a null digest or an address that is not in the tree get a null root and fail
        verification.
        """
        with_roots = self.with_proofs(requests).withColumn(
            "folded_root", folded_root(digest)
        )
        return with_roots.withColumn(
            "verified", (F.col("folded_root") == F.lit(self.root)).eqNullSafe(True)
        )

    def audit(
        self, docs: DataFrame, columns: Sequence[str] = LEAF_COLUMNS
    ) -> DataFrame:
        """Reconcile a table with the manifest, returning one row per ``doc_id`` in either, including null.

        For each ID, ``intact`` counts matching rows, ``missing`` those only in the manifest and
        ``unproved`` those only in the table. ``status`` is 'intact', 'removed', 'added', or 'changed'
        if there are both missing and unproved rows. Each leaf matches one copy of a row, and only if
        its proof verifies against the root.
        """
        expected = self.verify(
            self.leaves.select("doc_id", "leaf", "address").distinct()
        ).filter("verified")
        actual = docs.select(
            "doc_id", row_digest(columns).alias("leaf"), F.lit(True).alias("delivered")
        )
        by_leaf = stack(
            [expected.select("doc_id", "leaf", "verified"), actual]
        ).groupBy("doc_id", "leaf")
        leaf_counts = by_leaf.agg(
            F.count("verified").alias("promised"), F.count("delivered").alias("given")
        )
        counts = leaf_counts.groupBy("doc_id").agg(
            F.expr("sum(least(promised, given)) AS intact"),
            F.expr("sum(greatest(promised - given, 0)) AS missing"),
            F.expr("sum(greatest(given - promised, 0)) AS unproved"),
        )
        has_missing = F.col("missing") > 0
        has_extra = F.col("unproved") > 0
        status = (
            F.when(has_missing & has_extra, "changed")
            .when(has_missing, "removed")
            .when(has_extra, "added")
        )
        return counts.withColumn("status", status.otherwise("intact"))

    def _step(self, lookups: DataFrame, expanded_nodes: DataFrame) -> DataFrame:
        """Join each ``address`` to its parent node and descend to the child indexed by its last digit."""
        parents = (
            expanded_nodes.drop("digest")
            .withColumnRenamed("address", "parent")
            .hint("merge")
        )
        child_idx = F.expr(f"int(conv(right(address, 1), {self.fan_out}, 10))")
        digest = F.get("children", child_idx)
        siblings = F.struct(
            F.slice("children", 1, child_idx).alias("before"),
            F.slice("children", child_idx + 2, self.fan_out).alias("after"),
        )
        is_subroot = F.length("address") == self.source_digits
        return lookups.join(
            parents, _parent_address() == F.col("parent"), "left"
        ).select(
            *lookups.columns,
            digest.alias("digest"),
            F.when(is_subroot, digest).otherwise(F.col("subroot")).alias("subroot"),
            F.array_append("path", siblings).alias("path"),
        )


def _build_inner_nodes(leaves: DataFrame, leaf_depths: set[int]) -> DataFrame:
    """Build all inner nodes bottom-up, deduplicating identical nodes produced by duplicate rows."""
    nodes = create_literal_df(leaves.sparkSession, [], "address string, digest string")
    records = create_literal_df(leaves.sparkSession, [], _RECORD_SCHEMA)
    for depth in reversed(range(max(leaf_depths, default=0))):
        if depth + 1 in leaf_depths:
            nodes = nodes.union(
                leaves.filter(F.length("address") == depth + 1).select(
                    "address", "leaf"
                )
            )
        ordered_digests = F.sort_array(F.collect_list(F.struct("address", "digest")))[
            "digest"
        ]
        parents = nodes.groupBy(_parent_address().alias("parent")).agg(
            ordered_digests.alias("children")
        )
        parents = stage(
            parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256))
        )
        nodes = parents.select(F.col("parent").alias("address"), "digest")
        records = records.union(parents.select(F.lit(depth), "digest", "children"))
    return stage(records.dropDuplicates(["depth", "digest"]))


def _parent_address() -> Column:
    return F.expr("left(address, length(address) - 1)")
