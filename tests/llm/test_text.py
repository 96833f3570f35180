"""Test shingle hashing against a Python reference, text chunking, and connected components."""

from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import shingle_set
from tests.support import frame, collect_rows
from viewguard.llm.components import connected_components
from viewguard.llm.tasks import CHUNK_BYTES, iter_text_chunks
from viewguard.llm.text import shingle_sets


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAéÉ7 \n._😀\0", max_size=30), max_size=5), st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(texts, width)]
    reference = [shingle_set(text, width) for text in texts]
    expected = [len(a & b) for a in reference for b in reference]
    assert [len(a & b) for a in hashed for b in hashed] == expected


def test_chunking_preserves_order_without_splitting_texts():
    texts = ["a", None, "b" * 3 * CHUNK_BYTES, "", "c" * CHUNK_BYTES]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]


def test_connected_components_of_chain_cycle_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(60)] + [(n, 200) for n in range(201, 230)]
    edges += [(100, 101), (101, 100), (7, 7), (300, 300), (None, 100)]
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(
        connected_components(frame(spark, edges, "a INT, b INT"))
    ):
        nodes_by_component[component].append(node)
    expected = [list(range(61)), [100, 101], list(range(200, 230))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
