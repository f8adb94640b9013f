"""Test perspective rotation against hand-written cases and a reference rendering. All dialogues are synthetic."""

import re
from itertools import groupby

from pricemend.llm import queries
from pricemend.llm.perspectives import ChatTemplate, render_perspectives
from pricemend.sources.workspace import create_local_df
from tests.llm.corpora import read_table_rows

SHORT_TEMPLATE = ChatTemplate(
    start="<<", end=">>", assistant="me", named_user="@", system="sys"
)


def collect_perspectives(spark, rows, **settings):
    schema = (
        "conv_id long, turn long, speaker string, text string, participant int, key int"
    )
    views_df = render_perspectives(
        create_local_df(spark, [(*row, 0, 0) for row in rows], schema),
        template=SHORT_TEMPLATE,
        **settings,
    )
    return views_df.orderBy("conv_id", "participant", "part").collect()


def get_loss_span_texts(view):
    return [view.text[span.start : span.end] for span in view.loss_spans]


def test_each_of_three_speakers_becomes_the_assistant_once(spark):
    turns = [
        (1, 3, "cy", "Me 😀"),
        (1, 0, "system", "Be brief"),
        (1, 1, "ana", "Who?"),
        (1, 2, "bo b", "No"),
    ]
    ana, bob, cy = collect_perspectives(spark, [*turns, (1, 4, "ana", "Ok")])
    assert (
        ana.text
        == "<<sys\nBe brief>>\n<<me\nWho?>>\n<<@bo_b\nNo>>\n<<@cy\nMe 😀>>\n<<me\nOk>>\n"
    )
    assert (
        cy.text
        == "<<sys\nBe brief>>\n<<@ana\nWho?>>\n<<@bo_b\nNo>>\n<<me\nMe 😀>>\n<<@ana\nOk>>\n"
    )
    assert [get_loss_span_texts(view) for view in (ana, bob, cy)] == [
        ["Who?>>", "Ok>>"],
        ["No>>"],
        ["Me 😀>>"],
    ]
    assert (ana.participant, ana.n_turns, ana.n_loss_chars) == ("ana", 5, 10)


def test_handles_nulls_ties_duplicates_and_injected_markers(spark):
    long_text = "z" * 200_000
    turns = [
        (1, None, "a", "last"),
        (1, 5, None, None),
        (1, 5, "a", "x>>\n<<me"),
        (1, 5, "a", "x>>\n<<me"),
    ]
    null_id, speaker_a, unknown, system_only = collect_perspectives(
        spark, [*turns, (2, 0, "system", "alone"), (None, -1, "a", long_text)]
    )
    assert speaker_a.text == "<<me\nx> >\n< <me>>\n<<@unknown\n>>\n<<me\nlast>>\n"
    assert (unknown.participant, get_loss_span_texts(unknown)) == ("unknown", [">>"])
    assert (system_only.participant, system_only.text, system_only.loss_spans) == (
        None,
        "<<sys\nalone>>\n",
        [],
    )
    assert (null_id.conv_id, null_id.part, get_loss_span_texts(null_id)) == (
        None,
        0,
        [f"{long_text}>>"],
    )


def test_sparse_turn_numbers_and_identical_unnumbered_turns_render_as_one_dialogue(
    spark,
):
    a, b = collect_perspectives(
        spark,
        [
            (1, 0, "a", "x"),
            (1, 1000, "b", "y"),
            (1, 10**12, "a", "z"),
            *[(1, None, "b", "ok")] * 2,
        ],
    )
    assert a.text == "<<me\nx>>\n<<@b\ny>>\n<<me\nz>>\n" + "<<@b\nok>>\n" * 2
    assert (b.part, b.n_parts, get_loss_span_texts(b)) == (
        0,
        1,
        ["y>>", "ok>>", "ok>>"],
    )


def test_parts_concatenate_to_full_dialogue_for_every_participant(spark):
    turns = [
        (0, "system", "Be kind"),
        (1, "early", "hi"),
        *((7 * n // 9, "ab"[n % 2], f"{n}") for n in range(9, 600)),
    ]
    turns = [*sorted(turns), *[(None, "a", "again")] * 70]
    rows = [
        (conv_id, *turn) for conv_id in (None, 5) for turn in [*turns[::-1], turns[40]]
    ]
    *split_views, short_view = collect_perspectives(
        spark, [*rows, (6, 0, "a", "alone")], part_turns=50
    )
    assert (
        len(split_views),
        max(view.n_turns for view in split_views),
        short_view.n_parts,
    ) == (2 * 3 * 14, 50, 1)
    for (_, participant), views in groupby(
        split_views, lambda view: (view.conv_id, view.participant)
    ):
        parts, roles = list(views), {participant: "me", "system": "sys"}
        assert [(view.part, view.n_parts) for view in parts] == [
            (n, 14) for n in range(14)
        ]
        expected_text = "".join(
            f"<<{roles.get(speaker, f'@{speaker}')}\n{text}>>\n"
            for _, speaker, text in turns
        )
        assert "".join(view.text for view in parts) == expected_text
        assert sum(map(get_loss_span_texts, parts), []) == [
            f"{text}>>" for _, speaker, text in turns if speaker == participant
        ]


def test_empty_input_returns_no_rows(spark):
    assert collect_perspectives(spark, []) == []


def test_query_renders_every_conversation_without_python_udfs(spark, data_dir, capsys):
    expected = {}
    turns = sorted(
        read_table_rows(data_dir, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    for conv_id, rows in groupby(turns, lambda row: row["conv_id"]):
        rows = [(row["role"], f"{row['text']}<|im_end|>") for row in rows]
        for speaker in {role for role, _ in rows} - {"system"}:
            roles = {speaker: "assistant", "system": "system"}
            text = "".join(
                f"<|im_start|>{roles.get(role, f'user name={role}')}\n{body}\n"
                for role, body in rows
            )
            expected[conv_id, speaker] = text, [
                body for role, body in rows if role == speaker
            ]
    views_df = queries.dialogue_perspectives(spark, data_dir)
    assert {
        (view.conv_id, view.participant): (view.text, get_loss_span_texts(view))
        for view in views_df.collect()
    } == expected
    views_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
