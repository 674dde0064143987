"""All messages in these tests are synthetic."""

import random

from lauter.control import create_small_df
from lauter.llm.quotes import build_chats, link_replies
from lauter.session import scoped_setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def make_messages_df(spark, rows):
    schema = "thread string, message_id long, role string, text string"
    return with_conflicting_columns(create_small_df(spark, rows, schema).repartition(3))


def test_interleaved_replies_become_chats_without_quotes(spark):
    texts = [
        "Which yeast suits a cold cellar? Mine stays at nine degrees.",
        "Does anyone sell used kegs nearby?",
        "On Monday, Kim wrote:\n\n> WHICH yeast suits\r\n> a cold cellar?\n\nTry a lager strain.",
        "The shop by the bridge.\n\n>Does anyone sell used kegs nearby?",
        "> Kim wrote:\n>> Which yeast suits a cold cellar?\n> Try a lager strain.\nAs I wrote:\nok",
        "> Mine stays at nine degrees.\nThat is rather cold.",
        "> A message that the archive lacks.\n> > That is rather cold.\nIndeed.",
        "> Said only later on.\nWho said that?",
        "Said only later on.",
    ]
    rows = [("brewing", n, "member", text) for n, text in enumerate(texts)]
    rows.append(("other", 9, "guest", "> Try a lager strain.\nWrong list."))
    linked_df = link_replies(make_messages_df(spark, rows))

    replies_df = linked_df.filter("reply_to is not null")
    assert collect_sorted_tuples(
        replies_df, "message_id", "reply_to", "quote_level", "position", "text"
    ) == [
        (2, 0, 1, 1, "Try a lager strain."),
        (3, 1, 1, 1, "The shop by the bridge."),
        (4, 2, 1, 2, "As I wrote:\nok"),
        (5, 0, 1, 0, "That is rather cold."),
        (6, 5, 2, 1, "Indeed."),
    ]
    chats = collect_sorted_tuples(
        build_chats(linked_df), "message_ids", "reply_to", "messages"
    )
    assert [chat[:2] for chat in chats] == [
        ([0, 2, 4], None),
        ([1, 3], None),
        ([5, 6], 0),
        ([7], None),
        ([8], None),
        ([9], None),
    ]
    assert [turn.asDict() for turn in chats[-1][2]] == [
        {"role": "guest", "content": "Wrong list."}
    ]


def test_long_conversation_is_split_into_parts(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 12) for _ in range(70)]
    texts_with_quotes = [
        texts[0],
        *(f"> {previous}\n{text}" for previous, text in zip(texts, texts[1:])),
    ]
    rows = [
        ("topic", message_id, "member", text)
        for message_id, text in enumerate(texts_with_quotes)
    ]
    linked_df = link_replies(make_messages_df(spark, rows))
    parts = collect_sorted_tuples(
        build_chats(linked_df, turns_per_part=32), "conversation", "part", "messages"
    )
    assert [part for _, part, _ in parts] == [0, 1, 2]
    assert [turn.content for _, _, turns in parts for turn in turns] == texts


def test_full_quote_match_takes_precedence_over_earlier_partial_match(spark):
    texts = [
        "The cellar stays at nine degrees all year. Is that too cold?",
        "The cellar stays at nine degrees all year. Fine.",
        "> The cellar stays at nine\n> degrees all year. Fine.\nGood to hear.",
        "> The cellar stays at nine degrees all year.\nIn summer too?",
    ]
    rows = [
        ("topic", message_id, "member", text) for message_id, text in enumerate(texts)
    ]
    linked_df = link_replies(make_messages_df(spark, rows * 2))
    assert collect_sorted_tuples(linked_df, "message_id", "reply_to") == [
        (0, None),
        (1, None),
        (2, 1),
        (3, 1),
    ]


def get_parents_by_thread(spark, **threads):
    rows = [
        (name, n, "member", t)
        for name, texts in threads.items()
        for n, t in enumerate(texts)
    ]
    links = collect_sorted_tuples(
        link_replies(make_messages_df(spark, rows)), "thread", "message_id", "reply_to"
    )
    return {
        name: [parent for thread, _, parent in links if thread == name]
        for name in threads
    }


def test_quotes_of_duplicate_text_link_to_correct_parent(spark):
    turns = [
        "Is it open?",
        "> Is it open?\nYes. Come in.",
        ">> Is it open?\n> Yes. Come in.\nOn Sunday too?",
        ">> Yes. Come in.\n> On Sunday too?\nYes. Come in.",
        ">> On Sunday too?\n> Yes. Come in.\nGood.",
        ">> Is it open?\n> Yes. Come in.\nTo the first copy.",
        ">> Is it open?\n> Come in.\nTo the first copy, trimmed.",
        "> Yes. Come in.\nTo the nearest copy.",
    ]
    signature = "Sent from the brewing club of the old town by the river."
    signed = [
        f"{text} Cheers. {signature}" for text in ("Hello.", "Use rye.", "Any kegs?")
    ]
    signed.append(f"> Use rye. {signature}\nI will.")
    malt = "The malt comes on Monday."
    hops = "The hops come on Friday."
    scattered = [
        malt,
        f"{malt} {hops} Be there.",
        malt,
        hops,
        f"> {malt} {hops}\nNoted.",
    ]
    assert get_parents_by_thread(
        spark, turns=turns, signed=signed, scattered=scattered
    ) == {
        "turns": [None, 0, 1, 2, 3, 1, 1, 3],
        "signed": [None, None, None, 1],
        "scattered": [None, None, None, None, 1],
    }


def test_partial_sentence_quote_links_to_source(spark):
    wrapped = [
        "We keep the lager in the cellar under the old mill until the frost is over.",
        "Does anyone sell used kegs nearby?",
        "> in the cellar under\n> the OLD mill until\nIs it dry? The floor was wet last year.",
        ">> Does anyone sell used kegs nearby?\n> it dry? The floor\nIt is.",
        "> words that nobody here has said\nWhose are they?",
    ]
    unspaced = ["我们把啤酒放在老磨坊下面的地窖里。", "> 老磨坊下面的\n好。"]
    assert get_parents_by_thread(spark, wrapped=wrapped, unspaced=unspaced) == {
        "wrapped": [None, None, 0, 2, None],
        "unspaced": [None, 0],
    }


def test_nearest_duplicate_is_found_across_buckets(spark):
    texts = ["> Ping.\nPong." if n % 100 else "Ping." for n in range(300)]
    with scoped_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        parents = get_parents_by_thread(spark, topic=texts)["topic"]
    assert parents == [n - n % 100 if n % 100 else None for n in range(300)]


def test_thousands_of_replies_link_to_same_parent(spark):
    quotes = ["> The fair opens on Friday. Who is coming?", "> Who is coming?"]
    rows = [
        ("topic", n, "member", f"{quotes[n % 2]}\nGuest {n}.") for n in range(1, 5001)
    ]
    linked_df = link_replies(
        make_messages_df(spark, [("topic", 0, "host", quotes[0][2:]), *rows])
    )
    position_counts_df = (
        linked_df.filter("message_id > 0").groupBy("reply_to", "position").count()
    )
    assert collect_sorted_tuples(
        position_counts_df, "reply_to", "position", "count"
    ) == [(0, 0, 4999), (0, 1, 1)]


def test_handles_nulls_duplicate_ids_and_edge_case_texts(spark):
    rows = [(None, None, None, "No id and no thread.")] * 2
    rows += [
        (None, 1, "a", "> No id and no thread.\nStill linked."),
        (None, 1, "b", "Same id."),
    ]
    rows += [
        ("odd", n, "c", text) for n, text in enumerate([*EDGE_CASE_TEXTS, ">" * 5_000])
    ]
    linked_df = link_replies(make_messages_df(spark, rows))
    assert collect_sorted_tuples(
        linked_df, "thread", "message_id", "position", "text"
    ) == [
        (None, None, 0, "No id and no thread."),
        (None, 1, 0, "Same id."),
        (None, 1, 1, "Still linked."),
        *(
            ("odd", n, 0, (text or "").removesuffix("\r\n"))
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        ("odd", len(EDGE_CASE_TEXTS), 0, ""),
    ]


def test_no_messages(spark):
    assert build_chats(link_replies(make_messages_df(spark, []))).collect() == []
