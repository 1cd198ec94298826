import hashlib
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tabulab.llm.merkle import LEAF_COLUMNS, Manifest, folded_root, row_digest
from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes, fan_out):
    """Return the Merkle root and each input node's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fan_out], position % fan_out
            proof.append((group[:offset], group[offset + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def build_reference_tree(rows, fan_out):
    """Return the Merkle root and a (row, subroot, proof) tuple for each row."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        by_source[row[1] is not None, (row[1] or "").encode()].append(row)
    groups = [by_source[key] for key in sorted(by_source)]
    subroots, leaf_proofs = zip(
        *(tree(list(map(leaf_of, group)), fan_out) for group in groups)
    )
    root, subroot_proofs = tree(list(subroots), fan_out)
    return root, [
        (row, subroot, proof + subroot_proof)
        for group, subroot, proofs, subroot_proof in zip(
            groups, subroots, leaf_proofs, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def corpus(source_sizes):
    texts = [*EDGE_CASE_TEXTS, prose(0, 20_000)]
    rows = [(source, i) for source, size in source_sizes.items() for i in range(size)]
    return [(17 * i % 1000 - 50, source, None, i, texts[i % 11]) for source, i in rows]


# The last source sorts after the previous one in UTF-8, but before it in UTF-16.
SOURCE_SIZES = {None: 3, "": 1, "Web": 9, "hot": 82, "web": 10, "é": 2, "￮": 1, "😀": 4}
DUPLICATE_ROWS = [
    *((5, "hot", "aa", 1, text) for text in "x" * 30 + "y"),
    (None, "hot", *[None] * 3),
    (None,) * 5,
]


@pytest.mark.parametrize(
    ("rows", "fan_out"),
    [
        (corpus(SOURCE_SIZES) + DUPLICATE_ROWS, 3),
        (corpus({"only": 257}), 16),
        (corpus({str(number): 1 for number in range(17)}), 16),
        (corpus({None: 1}), 16),
    ],
)
def test_proofs_match_reference_tree(spark, many_ranges, no_broadcast, rows, fan_out):
    docs = (
        table(spark, DOCUMENT_SCHEMA, *rows)
        .repartition(5)
        .selectExpr("*", "1 AS leaf", "2 AS position")
    )
    manifest = Manifest.of(docs, fan_out=fan_out, keep=["position"])
    root, expected = build_reference_tree(rows, fan_out)
    actual = (
        manifest.with_proofs(manifest.leaves)
        .withColumn("folded", folded_root())
        .collect()
    )
    assert {(manifest.root, row.folded, row.position) for row in actual} == {
        (root, root, 2)
    }
    assert sorted(
        (row.leaf, row.subroot, list(map(tuple, row.proof))) for row in actual
    ) == sorted((leaf_of(row), subroot, proof) for row, subroot, proof in expected)


def test_saved_manifest_detects_modified_rows(spark, tmp_path):
    rows = [(doc_id, f"s{doc_id % 2}", "aa", 3, "Abc") for doc_id in range(60)]
    Manifest.of(table(spark, DOCUMENT_SCHEMA, *rows)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    modified_rows = [
        (2, "s0", "aa", 3, "abc"),
        (3, "s1", None, 3, "Abc"),
        (99, "s1", "aa", 3, "Abc"),
    ]
    delivered_df = table(spark, DOCUMENT_SCHEMA, rows[1], *modified_rows)
    addresses_df = manifest.leaves.select("doc_id", "address")
    proofs_df = manifest.with_proofs(delivered_df.join(addresses_df, "doc_id", "left"))
    verification_df = proofs_df.select(
        "doc_id", folded_root(row_digest()) == F.lit(manifest.root)
    )
    assert dict(verification_df.collect()) == {1: True, 2: False, 3: False, 99: None}
    unmatched_df = manifest.with_proofs(
        table(spark, "address string", "01F", "200", "0000", "")
    )
    assert [row[1:] for row in unmatched_df.collect()] == [(None, None)] * 4


def test_empty_table_has_no_root(spark):
    manifest = Manifest.of(table(spark, DOCUMENT_SCHEMA))
    assert manifest.root is None and manifest.with_proofs(manifest.leaves).isEmpty()
    assert manifest.audit(
        table(spark, DOCUMENT_SCHEMA, (1, *[None] * 4))
    ).collect() == [(1, 0, 0, 1, "added")]


def test_audit_counts_duplicates_and_ignores_unverified_leaves(spark):
    def make_row(doc_id, text="Abc"):
        return doc_id, "web", "aa", 3, text

    manifest = Manifest.of(
        table(
            spark,
            DOCUMENT_SCHEMA,
            *map(make_row, [1, 2, 3, 4, 4, 4, 5, None]),
            make_row(6, None),
        )
    )
    delivered_df = table(
        spark,
        DOCUMENT_SCHEMA,
        *map(make_row, [1, 4, 5, 5, 7, None]),
        make_row(2, "abc"),
        make_row(6, ""),
    )
    # Tamper with the test manifest: add a forged leaf that matches the modified row, and a duplicate leaf.
    forged_df = manifest.leaves.filter("doc_id = 2").withColumn(
        "leaf", F.lit(leaf_of(make_row(2, "abc")))
    )
    leaves_df = manifest.leaves.union(forged_df).union(
        manifest.leaves.filter("doc_id = 5")
    )
    audit_df = replace(manifest, leaves=leaves_df).audit(
        delivered_df.selectExpr("*", "1 AS leaf", "2 AS verified")
    )
    assert {row[0]: row[1:] for row in audit_df.collect()} == {
        None: (1, 0, 0, "intact"),
        1: (1, 0, 0, "intact"),
        2: (0, 1, 1, "changed"),
        3: (0, 1, 0, "removed"),
        4: (1, 2, 0, "removed"),
        5: (1, 0, 1, "added"),
        6: (0, 1, 1, "changed"),
        7: (0, 0, 1, "added"),
    }
