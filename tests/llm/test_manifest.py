import hashlib
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.llm.support import EDGE_CASE_ROWS, corpus, nulls_last_key
from tests.support import assert_same_rows, read_rows, to_tuples
from trolleyline.llm.manifest import Manifest, ParentNode, verify_proof
from trolleyline.llm.queries import verify_copy

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes):
    """Return the Merkle root and each input node's proof path (its left and right siblings at every level)."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
        for leaf_index, path in enumerate(paths):
            group_index, slot = divmod(leaf_index // span, 16)
            path.append(
                (
                    "".join(groups[group_index][:slot]),
                    "".join(groups[group_index][slot + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * 16
    return nodes[0], paths


def brute_force(rows, transform=lambda row: row):
    """Yield the expected verification results by hashing every proof path in full.

    `transform` maps an original row to the received row, or to None if the row is missing.
    """
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (nulls_last_key(row[0]), reference_leaf_digest(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_tree([reference_leaf_digest(row) for row in by_source[source]])
        for source in sources
    ]
    root, top_paths = build_merkle_tree([subroot for subroot, _ in trees])
    for source, (subroot, paths), top_path in zip(sources, trees, top_paths):
        for row, path in zip(by_source[source], paths):
            computed_hash = transform(row) and reference_leaf_digest(transform(row))
            for left, right in path + top_path:
                computed_hash = computed_hash and digest(left, computed_hash, right)
            proof = digest(*(left + right for left, right in path + top_path))
            yield row[0], reference_leaf_digest(
                row
            ), subroot, root, proof, computed_hash, computed_hash == root


def documents(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    random.Random(1).shuffle(sources)
    return [
        (doc_id - 7, source, "en", 5, f"Text {doc_id}")
        for doc_id, source in enumerate(sources)
    ]


def mishap(row):
    """Simulate corruption by dropping some rows (returning None) and changing the text or source of others."""
    return {0: None, 1: (*row[:4], "changed"), 2: (row[0], "elsewhere", *row[2:])}.get(
        (row[0] or 5) % 11, row
    )


def test_parent_fold_matches_rehashing_all_children():
    children = [digest(str(i)).encode() for i in range(16)]
    parent = ParentNode(children)
    new_child = digest("other").encode()
    for slot in [*range(16), 3]:
        updated_children = [*children[:slot], new_child, *children[slot + 1 :]]
        assert (
            parent.fold(slot, new_child)
            == hashlib.sha256(b"".join(updated_children)).hexdigest().encode()
        )
        assert parent.fold(slot, children[slot]) == parent.digest


@pytest.mark.parametrize(
    "sizes",
    [
        {"only": 1},
        {"only": 17},
        {
            None: 1,
            "": 2,
            "Z": 16,
            "a": 17,
            "é": 256,
            "\N{REPLACEMENT CHARACTER}": 257,
            "🙂": 4097,
        },
        {f"source {i}": 1 + i % 2 for i in range(257)},
    ],
)
def test_verification_matches_brute_force_across_tree_shapes(spark, sizes):
    rows = documents(sizes)
    received_df = corpus(spark, filter(None, map(mishap, rows)), COLUMNS)
    assert_same_rows(
        verify_copy(corpus(spark, rows, COLUMNS), received_df),
        brute_force(rows, mishap),
    )


def test_each_edge_case_row_gets_its_own_leaf(spark):
    rows = [
        (doc_id, "odd", None, text and len(text) or None, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [(None,) * 5, (1, "-", "-", -1, "-"), *[(9, "copies", "en", 1, "x")] * 600]
    docs_df = corpus(spark, rows, COLUMNS)
    assert_same_rows(verify_copy(docs_df, docs_df), brute_force(rows))


def test_verification_matches_brute_force_on_sample_documents(spark, sample_dir):
    column_names = [column.split()[0] for column in COLUMNS.split(", ")]
    rows = [
        tuple(row[name] for name in column_names)
        for row in read_rows(sample_dir, "documents")
    ]
    received_df = corpus(spark, filter(None, map(mishap, rows)), COLUMNS)
    result = verify_copy(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), received_df
    )
    assert_same_rows(result, brute_force(rows, mishap))


def test_saved_manifest_detects_altered_missing_and_added_rows(spark, target):
    rows = documents({"a": 300, "b": 3})
    Manifest.build(corpus(spark, rows, COLUMNS)).save(target)
    manifest = Manifest.load(spark, target)
    altered = (*rows[0][:4], None)
    added = (999, "a", "en", 0, "")
    received_df = corpus(spark, [altered, *rows[2:], added], COLUMNS)

    failures_df = (
        manifest.verify(received_df)
        .filter("NOT verified")
        .selectExpr("doc_id", "folded_root IS NULL")
    )
    assert_same_rows(failures_df, [(rows[0][0], False), (rows[1][0], True)])
    assert_same_rows(
        manifest.unlisted(received_df),
        [(row[0], reference_leaf_digest(row)) for row in (altered, added)],
    )
    assert {
        (subroot, manifest.root()) for _, subroot in to_tuples(manifest.subroots())
    } == {expected_row[2:4] for expected_row in brute_force(rows)}


def test_proofs_verify_against_root_without_shuffle(spark, plan_of):
    rows = documents({"a": 300, None: 1}) + [
        (doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS[:8]
    ]
    manifest = Manifest.build(docs_df := corpus(spark, rows, COLUMNS))
    proofs_df = manifest.verify(docs_df).select("doc_id", "proof")
    root = manifest.root()
    received_rows = [
        *filter(None, map(mishap, rows)),
        (999, "a", "en", 0, "comes without a proof"),
    ]
    received_df = spark.createDataFrame(
        corpus(spark, received_rows, COLUMNS)
        .join(proofs_df, "doc_id", "left")
        .toArrow()
    )

    result = received_df.select(
        "doc_id", verify_proof(root), verify_proof(digest("other")), verify_proof(None)
    )
    assert_same_rows(
        result, [(row[0], row in rows, False, False) for row in received_rows]
    )
    assert "Exchange" not in plan_of(result)


def test_manifest_diff_matches_row_level_diff(spark):
    edge_rows = [(doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_ROWS]
    old_rows = (
        documents({"same": 600, "grown": 600, "troubled": 300, "gone": 2}) + edge_rows
    )
    new_rows = [
        row if row[1] != "troubled" else mishap(row)
        for row in old_rows
        if row[1] not in ("gone", None)
    ]
    new_rows = [
        *filter(None, new_rows),
        *dict.fromkeys(edge_rows[1:]),
        (None, None, "en", 0, ""),
        (5000, "grown", "en", 0, ""),
    ]

    old_keys, new_keys = (
        {(row[1], row[0]) for row in Counter(left) - Counter(right)}
        for left, right in ((old_rows, new_rows), (new_rows, old_rows))
    )
    changes = {
        "removed": old_keys - new_keys,
        "added": new_keys - old_keys,
        "altered": old_keys & new_keys,
    }
    before, after = (
        Manifest.build(corpus(spark, rows, COLUMNS)) for rows in (old_rows, new_rows)
    )
    assert_same_rows(
        before.changes_to(after),
        [(*key, change_type) for change_type, keys in changes.items() for key in keys],
    )
    assert all(changes.values()) and to_tuples(after.changes_to(after)) == []
    with pytest.raises(ValueError, match="different fields"):
        before.changes_to(replace(after, fields=["text"]))


def test_incremental_update_matches_full_rebuild(spark, target):
    old_rows = documents({"a": 300, "b": 17, "gone": 1}) + [
        (doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_ROWS
    ]
    upserts = [
        (3, "elsewhere", "en", 1, "x"),
        (1009, None, None, None, None),
        (None, "a", "en", 0, ""),
    ]
    upserts += [(-5000, "a", "en", 3, "new")] * 2
    removed_ids = [
        3,
        1010,
        1010,
        7777,
        *(row[0] for row in old_rows if row[1] == "gone"),
    ]
    new_rows = [
        row
        for row in old_rows
        if row[0] not in {*removed_ids, *(row[0] for row in upserts)}
    ] + upserts

    Manifest.build(corpus(spark, old_rows, COLUMNS)).save(target)
    removed_ids_df = corpus(spark, zip(removed_ids), "doc_id bigint")
    updated_manifest = Manifest.load(spark, target).revised(
        corpus(spark, upserts, COLUMNS), removed_ids_df
    )
    result = updated_manifest.verify(corpus(spark, new_rows, COLUMNS)).select(
        "doc_id", "leaf", "subroot", "root", "verified"
    )
    assert_same_rows(
        result, [(*expected_row[:4], True) for expected_row in brute_force(new_rows)]
    )


def test_incremental_update_handles_no_op_and_delete_all(spark):
    docs_df = corpus(spark, documents({"a": 20}), COLUMNS)
    empty_df = corpus(spark, [], COLUMNS)
    manifest = Manifest.build(docs_df)
    empty_manifest = manifest.revised(empty_df, removed=docs_df)
    assert empty_manifest.root() is None
    assert (
        manifest.revised(empty_df).root()
        == manifest.root()
        == empty_manifest.revised(docs_df).root()
    )


def test_empty_corpus_has_no_root(spark):
    docs_df = corpus(spark, [], COLUMNS)
    manifest = Manifest.build(docs_df)
    assert manifest.root() is None and to_tuples(manifest.changes_to(manifest)) == []
    assert to_tuples(verify_copy(docs_df, docs_df)) == []
