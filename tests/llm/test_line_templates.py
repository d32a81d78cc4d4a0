"""Test line template removal on injected boilerplate and against a reference implementation."""

import re
from collections import Counter, defaultdict
from math import ceil

import pytest

from fleetlake.llm import jobs
from fleetlake.llm.line_templates import LineTemplates
from fleetlake.llm.words import WORD_PATTERN
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm.corpus import documents, prose, with_clashing_columns, make_documents

pytestmark = pytest.mark.usefixtures("side_by_side")


def reference_remove_templates(texts: dict[int, str]) -> dict[int, str]:
    lines = {line for text in texts.values() for line in text.split("\n")}
    masked = {
        line: [
            "<*>" if re.search("[0-9]", word) else word
            for word in re.findall(WORD_PATTERN, line)
        ]
        for line in lines
    }
    word_keys = {
        line: [
            (len(words), *words[:2], *indexed_word) for indexed_word in enumerate(words)
        ]
        for line, words in masked.items()
    }
    key_counts = Counter(key for line in lines for key in word_keys[line])

    def extract_template(line: str) -> str:
        counts = [key_counts[key] for key in word_keys[line]]
        support = sorted(counts, reverse=True)[
            max(ceil(len(counts) * 6 / 10), min(len(counts), 3)) - 1
        ]
        words = [
            word if 2 * count > support else "<*>"
            for word, count in zip(masked[line], counts)
        ]
        return (
            " ".join(words)
            if support > 1 and 3 * (len(words) - words.count("<*>")) >= len(words)
            else line
        )

    templates = {line: extract_template(line) for line in lines if masked[line]}
    texts_by_template = defaultdict(set)
    for text in texts.values():
        for line in filter(templates.get, text.split("\n")):
            texts_by_template[templates[line]].add(text)
    return {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if len(texts_by_template[templates.get(line)]) < 5
        )
        for doc_id, text in texts.items()
    }


def test_replaces_variable_fields_with_wildcards(spark):
    def make_lines(i: int) -> tuple[list[str], list[str]]:
        name = prose(("name", i), 1)
        day = ["Monday", "Friday", "Sunday"][i % 3]
        boilerplate = [
            "All rights reserved.",
            f"Page {i} of 40",
            f"{i}:15 comment removed by {name}",
            f"Posted by {name} in the forum on {day}",
            f"Posted by the editors of {name} for subscribers",
        ]
        return boilerplate, [
            prose(i),
            "",
            f"{i} {i * 7}",
            f"It is {prose(('own', i), 2)}",
        ]

    texts = [
        "\n".join([*boilerplate[:2], *content, *boilerplate[2:]])
        for boilerplate, content in map(make_lines, range(30))
    ]
    line_templates = LineTemplates(documents(spark, texts))
    assert collect_by_key(line_templates.templates(), "template", "documents") == {
        "All rights reserved.": 30,
        "Page <*> of <*>": 30,
        "<*> comment removed by <*>": 30,
        "Posted by <*> in the forum on <*>": 30,
        "Posted by the editors of <*> for subscribers": 30,
    }
    assert collect_by_key(
        line_templates.cleaned(), "doc_id", "text", "n_lines", "n_dropped"
    ) == {i: ("\n".join(make_lines(i)[1]), 9, 5) for i in range(30)}


def test_handles_edge_case_rows(spark):
    long_line = prose("line", 100_000)
    many_lines = prose("lines", 100_000).replace(" ", "\n")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        *[(4, "a copy\nis one document")] * 4,
        (5, "twice\n" * 9),
        (6, "twice"),
    ]
    boilerplate_rows = [
        (7, f"{long_line} one\nfooter\r\nstays"),
        (None, f"footer\n{long_line} two"),
        (7, f"{long_line} three"),
    ]
    docs = with_clashing_columns(
        make_documents(
            spark, [*rows, *boilerplate_rows, (8, f"{many_lines}\n  footer")]
        )
    )
    expected = [(doc_id, text, 0) for doc_id, text in rows]
    expected += [(7, "stays", 2), (None, "", 2), (7, "", 1), (8, many_lines, 1)]
    assert_same_rows(
        collect_rows(LineTemplates(docs, min_documents=3).cleaned().drop("n_lines")),
        expected,
    )


def test_handles_empty_input(spark):
    line_templates = LineTemplates(documents(spark, []))
    assert line_templates.cleaned().count() == line_templates.templates().count() == 0


def test_job_matches_reference_implementation(spark, medium_dir):
    texts = collect_by_key(
        jobs.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = reference_remove_templates(texts)
    assert (
        collect_by_key(jobs.template_line_removal(spark, medium_dir), "doc_id", "text")
        == expected
        != texts
    )
