from tallyspark.llm.quotes import link_quotes


def archive(spark, rows):
    return spark.createDataFrame(rows, "message_id long, subject string, sent long, text string, root string")


# The messages are made up for the tests.
FIRST = "Shall we meet?\n\nI can do any day."


def test_replies_are_linked_through_nested_quotes(spark):
    rows = [
        (10, "s", 1, FIRST),
        (11, "s", 2, "Jo wrote:\n> Shall   we MEET?\n>\n> I can do any day.\nMonday then."),
        (12, "s", 3, "> > Shall we meet?\n> Monday then.\nFine.\n\n> quoted of old\nBye."),
        (13, "s", 4, "> I can do any day.\nSo can I."),
        (14, "other", 5, "> Monday then.\nWhat?"),
        (15, "s", 0, "> Monday then.\nToo early."),
        (16, None, 6, None),
        (None, "s", 7, "> Monday then.\nNo id."),
        (13, "s", 4, "> I can do any day.\nSo can I."),
    ]
    found = link_quotes(archive(spark, [(*r, "x") for r in rows]))
    assert found.columns == ["message_id", "subject", "sent", "text", "root", "reply"]
    got = sorted(((r.message_id, tuple(r.reply)) for r in found.collect()), key=repr)
    assert got == sorted(
        [
            (10, (None, 10, FIRST)),
            (11, (10, 10, "Monday then.")),
            (12, (11, 10, "Fine.\n\nBye.")),
            (13, (10, 10, "So can I.")),
            (13, (10, 10, "So can I.")),
            (14, (11, 10, "What?")),
            (15, (None, 15, "Too early.")),
            (16, (None, 16, None)),
            (None, (None, None, "No id.")),
        ],
        key=repr,
    )


def test_replies_under_another_subject_find_their_original(spark):
    rows = [
        (1, "Lunch", 1, "Who comes along?"),
        (2, "Trip", 2, "Who comes along?"),
        (3, "RE: Fwd: trip", 3, "> Who comes along?\nI do."),
        (4, "Something else", 4, "> > Who comes along?\n> I do.\nGood."),
        (5, "Re: Lunch", 5, "> Who comes along?\nI do."),
        (6, "No subject", 6, "> > Who comes along?\n> I do.\n\n> Good.\nSee you."),
    ]
    found = link_quotes(archive(spark, [(*r, "x") for r in rows])).collect()
    assert {r.message_id: r.reply.answers for r in found} == {1: None, 2: None, 3: 2, 4: 3, 5: 1, 6: 3}


def test_no_messages(spark):
    assert link_quotes(archive(spark, [])).count() == 0
