"""Free questions answered from code: a labelled set of made-up submissions."""

from markwell.operators.annotate import answer_questions, compared_value, rank_passages

ASK = "Which workspace id are the daily node hours for?"
LABELLED = [
    ("SELECT sum(nodeHours) FROM t WHERE workspaceId = '7340'", "7340"),
    ("WHERE metadata.workloadMetadata.workspaceId = '-42' GROUP BY date", "-42"),
    ("WHERE '7340' = t.workspaceId", "7340"),
    ("WHERE workspaceId IN ('7340') AND 1 = 1", "7340"),
    ("WHERE workspace_id in (7340)", "7340"),
    ("WHERE CAST(workspaceId AS STRING) = '7340'", "7340"),
    ("WHERE `workspaceId` <=> \"7340\"", "7340"),
    ("df.filter(col('workspace_id') == '7340')", "7340"),
    ("df.filter(F.col('workspaceId').isin(['7340']))", "7340"),
    ("df.where(df['workspaceId'].isin('7340'))", "7340"),
    ("df.where(F.lit('7340') == F.col('workspaceId'))", "7340"),
    ("df.where(df.workspaceId == lit('7340'))", "7340"),
    ("SELECT * FROM a JOIN b ON a.workspaceId = b.workspaceId WHERE a.workspaceId = '7340'", "7340"),
    ("SELECT * FROM a JOIN b ON a.workspaceId = b.workspaceId", None),
    ("SELECT workspaceId, 5 AS n FROM t WHERE clusterId = '3'", None),
    ("-- was workspaceId = '1'\nSELECT sum(nodeHours) FROM t WHERE workspaceId = '7340'", "7340"),
    ("SELECT count(*) FROM t WHERE workspaceId = '1'\n\nSELECT date, sum(nodeHours) AS daily_node_hours\nFROM t "
     "WHERE workspaceId = '7340' GROUP BY date", "7340"),
    ("", None),
]


def test_labelled_questions_are_answered():
    wrong = [(text, got) for text, expected in LABELLED if (got := compared_value(ASK, text)) != expected]
    assert not wrong


def test_passages_about_the_question_come_first():
    passages = ["sort the table", "daily node hours per workspace", "node types", ""]
    assert rank_passages(ASK, passages)[0] == passages[1]
    assert rank_passages("?", passages) == passages and rank_passages(ASK, []) == []


def test_each_submission_is_answered_and_failures_stay_apart(spark):
    rows = [(i, text) for i, (text, _) in enumerate(LABELLED)] + [(99, None)]
    texts = spark.createDataFrame(rows, "submission_id long, full_context string").repartition(3)

    def judge(question, context):
        if "clusterId" in context:
            raise ValueError("no answer")
        return compared_value(question, context)

    got = {r.submission_id: r for r in answer_questions(texts, "submission_id", "full_context", [ASK, ASK], lambda: judge).collect()}
    assert len(got) == len(LABELLED)
    assert [got[i].answer for i in range(len(LABELLED))] == [expected for _, expected in LABELLED]
    assert [i for i in got if got[i].error] == [14]
