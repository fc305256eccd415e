import re
from os.path import commonprefix

from pyspark.sql.functions import col, when

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, prose, records
from tunemart.llm import line_dedup, queries
from tunemart.llm.line_dedup import PARAGRAPHS, DedupUnits

FOOTER = "All rights reserved by nobody at all"


def collect_kept_texts(spark, rows, **options) -> dict:
    deduplicated = line_dedup.with_deduplicated_text(
        create_documents_df(spark, rows), **options
    )
    return dict(deduplicated.select("doc_id", "kept_text").collect())


def brute_force_dedup(rows) -> dict:
    """Return the deduplicated text and removed spans for each distinct document.

    This single-pass reference implementation compares content directly instead of using hashes.
    """
    seen = {}
    results = {}
    run_words = DedupUnits().run_words
    for row in corpus.sort_distinct_documents(rows):
        text = row[1] or ""
        words, casefolded = (
            list(re.finditer(r"\S+[^\S\n]*", text)),
            text.casefold().split(),
        )
        index_by_offset = {word.start(): n for n, word in enumerate(words)}
        removed = [False] * len(text)
        for start, end, content, is_run in DedupUnits().of(text):
            context = [], []
            if is_run:
                first = index_by_offset[start]
                last = index_by_offset[start] + run_words - 1
                context = (
                    casefolded[:first][::-1][:run_words],
                    casefolded[last + 1 :][:run_words],
                )
            if is_run and content in seen:
                n_before, n_after = (
                    len(commonprefix(pair)) for pair in zip(context, seen[content])
                )
                start = words[first - n_before].start()
                end = words[last + n_after].end()
            if content in seen:
                removed[start:end] = [True] * (end - start)
            seen.setdefault(content, context)
        kept_text = "".join(
            char for char, is_removed in zip(text, removed) if not is_removed
        )
        results[row] = kept_text, corpus.find_true_spans(removed)
    return results


def test_keeps_first_occurrence_and_reports_original_offsets(spark):
    footer_variant = "ＡLL  rights\tRESERVED by nobody at all\r"
    rows = [(2, f"😀 two\n{footer_variant}\nok\nend"), (1, f"{FOOTER}\nok\n\n{FOOTER}")]
    deduplicated = line_dedup.with_deduplicated_text(
        create_documents_df(spark, rows)
    ).drop("text")
    assert sorted(deduplicated.collect()) == [
        (1, f"{FOOTER}\nok\n\n", 36, 1, 0, [(41, 77)]),
        (2, "😀 two\nend", 42, 2, 0, [(6, 48)]),
    ]


def test_removes_short_duplicate_lines_and_keeps_blank_lines(spark):
    rows = [
        (1, "Home\n\none\n \n©"),
        (2, "HOME\n\ntwo\n \n©"),
        (3, "x\nx\nx\nHome again"),
    ]
    assert collect_kept_texts(spark, rows) == dict(rows) | {
        2: "\ntwo\n \n",
        3: "x\nHome again",
    }


def test_removes_duplicate_48_word_passages_and_keeps_surrounding_text(spark):
    def make_text_with_passage(n: int) -> str:
        return f"{prose(200 + n, n % 40)} <{n} {prose(n % 100, 48)} {n}> {prose(400 + n, n % 30)}"

    rows = [(n, make_text_with_passage(n)) for n in range(200)]
    assert collect_kept_texts(spark, rows) == {
        n: text if n < 100 else text.replace(f"{prose(n % 100, 48)} ", "")
        for n, text in rows
    }


def test_removes_duplicate_passages_at_boundaries_across_lines_and_within_document(
    spark,
):
    passage = f"{prose(1, 7)}\n{prose(2, 40)}\n{prose(3, 6)}"
    rows = [
        (1, f"{passage} one {passage} end"),
        (2, f"{passage} two"),
        (3, f"three {passage}"),
        (4, f"four {'  '.join(passage.upper().split())} more"),
    ]
    assert collect_kept_texts(spark, rows) == {
        1: f"{passage} one end",
        2: "two",
        3: "three ",
        4: "four more",
    }


def test_keeps_adjacent_words_absent_from_first_occurrence(spark):
    rows = [(n, f"{prose(0, 50)}\n{'The' if n else 'A'} text {n}") for n in range(3)]
    assert collect_kept_texts(spark, rows) == dict(rows) | {
        1: "The text 1",
        2: "The text 2",
    }


def test_paragraph_dedup_requires_full_paragraph_match(spark):
    paragraph = f"{FOOTER}\nsecond line"
    rows = [
        (1, paragraph),
        (2, f"{FOOTER}\nother line"),
        (3, f"top\n \n{paragraph}\n\n\nbottom"),
    ]
    units = DedupUnits(PARAGRAPHS, run_words=None)
    assert collect_kept_texts(spark, rows, units=units) == dict(rows) | {
        3: "top\n \nbottom"
    }


def test_priority_takes_precedence_over_doc_id(spark):
    rows = [(1, FOOTER), (2, FOOTER), (3, FOOTER)]
    priority = when(col("doc_id") > 1, -col("doc_id"))
    assert collect_kept_texts(spark, rows, priority=priority) == {
        1: "",
        2: "",
        3: FOOTER,
    }


def test_edge_cases_and_frequent_line_match_brute_force(spark):
    rows = EDGE_CASE_DOCUMENTS + [(n, f"{prose(n, 30)}\n{FOOTER}") for n in range(100)]
    docs = corpus.with_clashing_columns(create_documents_df(spark, rows))
    results = records(line_dedup.with_deduplicated_text(docs))
    expected = brute_force_dedup(rows)
    assert len(results) == len(rows)
    corpus.assert_conflicting_columns_preserved(results)
    for row in results:
        assert (row["kept_text"], row["removed_spans"]) == expected[
            row["doc_id"], row["text"]
        ]


def test_dedup_preserves_schema_and_drops_only_newly_empty_documents(spark):
    rows = [(1, FOOTER), (2, FOOTER), (3, f"{FOOTER}\nown"), (4, None), (5, "")]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "99L AS n_chars", "'mine' AS kept_text"
    )
    docs = corpus.with_clashing_columns(docs)
    deduplicated = line_dedup.deduplicate_text(docs, length_column="n_chars")
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(row[:4] for row in deduplicated.collect()) == [
        (1, FOOTER, 99, "mine"),
        (3, "own", 3, "mine"),
        (4, None, 99, "mine"),
        (5, "", 99, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_kept_texts(spark, []) == {}


def test_job_matches_brute_force_on_sample_data(spark, ordinary):
    expected = brute_force_dedup(corpus.read_sample_documents(ordinary))
    results = records(queries.repeated_lines_removed(spark, ordinary))
    assert {row["doc_id"]: (row["text"], row["removed_spans"]) for row in results} == {
        doc_id: text_and_spans for (doc_id, _), text_and_spans in expected.items()
    }
