from __future__ import annotations

import random
from collections import Counter, defaultdict

from ledgercast.llm import decontamination
from ledgercast.llm.decontamination import (
    contamination_report,
    find_contamination,
    search,
)
from ledgercast.llm.postings import PositionalIndex
from tests.llm import plain
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import frame, rows

ITEM_SCHEMA = "item_id long, text string"
REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def expected_report(
    docs: list[tuple], items: list[tuple], ngram_size: int = 10
) -> Counter:
    results = plain.compute_contamination([row[1] for row in docs], items, ngram_size)
    return Counter(
        (row[0], n_words, n_hit, tuple(item_ids), n_hit > 0)
        for row, (n_words, n_hit, item_ids) in zip(docs, results)
    )


def test_edge_case_documents_and_items_match_reference(spark):
    passage = plain.terms(generate_text(77, 25))
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:18])),
        (9, "same LINE"),
        (9, "same LINE"),
        (None, "one"),
    ]
    items += [(3, None), (4, "?!"), (5, "été"), (6, "日本語 \U0001f600")]
    docs = [
        *make_edge_case_rows(),
        (70, f"Before: {'--'.join(passage).upper()}, after"),
        (71, " ".join(passage[:9])),
        (72, " ".join(passage[9:16])),
    ]
    report_df = find_contamination(
        documents(spark, docs), frame(spark, ITEM_SCHEMA, items)
    )
    assert rows(report_df, *REPORT_COLUMNS) == expected_report(docs, items)


def test_persisted_index_finds_all_exact_and_near_matches_across_segments_and_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "CANDIDATES_AT_ONCE", 50)
    rng = random.Random(2)
    docs = [
        (doc_id, " ".join(rng.choices("aaabbcd", k=rng.randrange(30))))
        for doc_id in range(150)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randrange(2, 9))))
        for item_id in range(12)
    ]
    PositionalIndex.build(
        documents(spark, docs), f"{tmp_path}/index", segment_bytes=400
    )
    index = PositionalIndex.open(spark, f"{tmp_path}/index")
    report = contamination_report(
        index,
        search(index, frame(spark, ITEM_SCHEMA, items), 5, slop=2, block_words=25),
    ).collect()
    actual_report = Counter(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in report
    )
    assert actual_report == expected_report(docs, items, 5)

    expected_near_matches = defaultdict(set)
    for doc_id, text in docs:
        words = text.split()
        for item_id, item_words in ((item_id, text.split()) for item_id, text in items):
            for ngram in (
                item_words[offset : offset + 5]
                for offset in range(max(1, len(item_words) - 4))
            ):
                for start in (
                    position for position, word in enumerate(words) if word == ngram[0]
                ):
                    end = start
                    for word in ngram:
                        end = (
                            words.index(word, end) + 1 if word in words[end:] else 1_000
                        )
                    if 0 < end - start - len(ngram) <= 2:
                        expected_near_matches[doc_id, str(item_id)].update(
                            range(start, end)
                        )
    actual_near_matches = defaultdict(set)
    for row in report:
        for match in (match for match in row.matches if not match.exact):
            actual_near_matches[row.doc_id, match.item_id].update(
                range(match.start, match.end)
            )
    assert (
        actual_near_matches == expected_near_matches
        and len(expected_near_matches) > 100
    )


def test_empty_inputs_report_no_contamination(spark):
    assert (
        find_contamination(
            documents(spark, []), frame(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    report_df = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), frame(spark, ITEM_SCHEMA, [])
    )
    assert rows(report_df, *REPORT_COLUMNS) == Counter(
        [(1, 2, 0, (), False), (2, 0, 0, (), False)]
    )
