"""Tests that the containment search matches a brute-force comparison of all item-document pairs."""

from random import Random

import regex

from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillstream.llm import decontamination
from tillstream.llm.decontamination import (
    choose_bin_bits,
    contamination_report,
    drop_contaminated,
    find_contained_items,
)


def make_benchmark_df(spark, texts):
    return with_conflicting_columns(
        table(spark, "item_id long, text string", enumerate(texts))
    )


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1) if words else 0)
    }


def brute_force_containment(rows, items):
    item_shingle_sets = [shingles(text) for text in items]
    return sort_rows(
        {
            (doc_id, item_id, len(item_set & doc_set) / len(item_set))
            for doc_id, doc_set in ((doc_id, shingles(text)) for doc_id, text in rows)
            for item_id, item_set in enumerate(item_shingle_sets)
            if doc_id is not None
            and item_set
            and 100 * len(item_set & doc_set) >= 80 * len(item_set)
        }
    )


def make_contaminated_docs(rng: Random, items: list[list[str]]) -> list[tuple]:
    """Generate documents of varying length, each with a full item or a near-threshold prefix."""
    rows = []
    for doc_id in range(120):
        item = rng.choice(items)
        filler_length = rng.choice([0, 10, 300, 3000])
        prefix = item[
            : round((len(item) - 4) * rng.choice([1, 0.82, 0.8, 0.78, 0.4])) + 4
        ]
        separator = rng.choice([" ", "!!\n", " | "])
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *generate_words(rng, filler_length),
                        separator.join(prefix).upper(),
                        "end",
                    ]
                ),
            )
        )
    return rows


def test_pairs_match_brute_force_with_edge_case_items(spark):
    rng = Random(6)
    items = [generate_words(rng, size) for size in (5, 6, 9, 14, 14, 29, 54)]
    rows = make_contaminated_docs(rng, items) + make_edge_case_rows(rng)
    rows.append((500, f"{rows[-3][1]} {' '.join(items[0])}"))
    texts = [
        *map(" ".join, items),
        " ".join(items[3]),
        None,
        "",
        "?!",
        "two WORDS",
        "no id here",
    ]
    matches_df = find_contained_items(
        make_documents_df(spark, rows), make_benchmark_df(spark, texts)
    )
    assert collect_sorted(matches_df) == brute_force_containment(rows, texts)


def test_finds_long_items_with_coarser_signatures(spark):
    rng = Random(7)
    items = [generate_words(rng, size) for size in (104, 154, 404)]
    rows = make_contaminated_docs(rng, items)
    texts = list(map(" ".join, items))
    matches_df = find_contained_items(
        make_documents_df(spark, rows), make_benchmark_df(spark, texts)
    )
    assert collect_sorted(matches_df) == brute_force_containment(rows, texts)
    assert (
        choose_bin_bits(80, 80)[0][10]
        == 11
        < choose_bin_bits(8, 80)[0][10]
        < choose_bin_bits(8, 80)[0][14]
    )


def test_finds_entire_benchmark_in_one_document(spark):
    rng = Random(9)
    texts = [" ".join(generate_words(rng, 20)) for _ in range(3000)]
    matches_df = find_contained_items(
        make_documents_df(spark, [(1, "\n".join(texts))]),
        make_benchmark_df(spark, texts),
    )
    assert collect_sorted(matches_df) == sort_rows(
        (1, item_id, 1.0) for item_id in range(len(texts))
    )


def test_scores_texts_with_same_id_separately_and_counts_duplicates_once(spark):
    item = generate_words(Random(10), 24)
    excerpts = [
        (1, item[:16]),
        (1, item[8:]),
        (2, item[:16] * 3),
        (3, item[:20]),
        (3, item[:22]),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in excerpts]
    )
    benchmark_df = make_benchmark_df(spark, [" ".join(item)])
    assert collect_sorted(
        find_contained_items(docs_df, benchmark_df.union(benchmark_df))
    ) == [(3, 0, 0.9)]


def test_shared_template_does_not_cause_candidate_fan_out(spark, monkeypatch):
    rng = Random(11)
    template = generate_words(rng, 24)
    items = [template + generate_words(rng, 12) for _ in range(60)]
    items += [
        template,
        template + generate_words(rng, 5),
        template + generate_words(rng, 6),
    ]
    rows = make_contaminated_docs(rng, items)
    texts = list(map(" ".join, items))
    rows.append((500, " ".join(template)))
    original_candidates = decontamination._candidates
    max_items_per_hash = []

    def candidates_spy(docs, index, *args):
        max_items_per_hash.extend(
            index.groupBy("hash").count().agg({"count": "max"}).first()
        )
        return original_candidates(docs, index, *args)

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    matches_df = find_contained_items(
        make_documents_df(spark, rows), make_benchmark_df(spark, texts)
    )
    assert collect_sorted(matches_df) == brute_force_containment(rows, texts)
    # Template shingles index only the two items that meet the threshold on the template alone.
    assert max_items_per_hash == [2]


def test_report_and_filter_preserve_clean_documents(spark):
    leaked_text = " ".join(generate_words(Random(8), 20))
    docs_df = make_documents_df(
        spark,
        [(1, f"So {leaked_text}."), (1, f"So {leaked_text}."), (2, "clean"), (3, None)],
    )
    benchmark_df = make_benchmark_df(spark, [leaked_text, leaked_text])
    leaked = (1, True, 2, 0, 1.0)
    clean = (False, 0, None, 0.0)
    assert collect_sorted(contamination_report(docs_df, benchmark_df)) == [
        leaked,
        leaked,
        (2, *clean),
        (3, *clean),
    ]
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df)) == collect_sorted(
        docs_df.filter("doc_id > 1")
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, ["a b"])
        ).count()
        == 0
    )
