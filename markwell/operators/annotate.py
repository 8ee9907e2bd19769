"""Table annotation with a pluggable judge: a closed-set label with a confidence.

The judge runs in ``mapInPandas`` with one instance per partition; every row gets a
label from the closed set or NULL with an ``error`` (a failed call, or an answer
outside the set), so one bad row never stops the run.  Free questions are answered from
a text column in the same way.
"""

from __future__ import annotations

import math
import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Annotator = Callable[[Mapping[str, object]], tuple[str, float]]


def annotate(df: DataFrame, keep: Sequence[str], annotator_factory: Callable[[], Annotator],
             labels: Sequence[str]) -> DataFrame:
    """Add ``label``, ``confidence``, ``error`` and ``elapsed_s`` to the ``keep`` columns."""
    allowed = set(labels)
    schema = T.StructType([df.schema[c] for c in keep] + [
        T.StructField("label", T.StringType()), T.StructField("confidence", T.DoubleType()),
        T.StructField("error", T.StringType()), T.StructField("elapsed_s", T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        annotator = annotator_factory()
        for pdf in batches:
            out = {f.name: [] for f in schema.fields}
            for row in pdf.to_dict("records"):
                start = time.perf_counter()
                label, conf, err = None, None, None
                try:
                    label, conf = annotator(row)
                    if label not in allowed:
                        label, conf, err = None, None, f"label {label!r} is outside {sorted(allowed)}"
                except Exception as exc:
                    err = f"{type(exc).__name__}: {exc}"
                for c in keep:
                    out[c].append(row[c])
                out["label"].append(label)
                out["confidence"].append(None if conf is None else float(conf))
                out["error"].append(err)
                out["elapsed_s"].append(time.perf_counter() - start)
            yield pd.DataFrame(out)

    return df.mapInPandas(run, schema)


Answerer = Callable[[str, str], str | None]


def answer_questions(texts: DataFrame, key: str, text: str, questions: Sequence[str],
                     judge_factory: Callable[[], Answerer]) -> DataFrame:
    """``key``, ``question``, ``answer`` and ``error`` for every row and distinct question.

    The judge gets one question and one whole text.  Its answer counts only if it occurs
    word for word in the text, else it is NULL; so it is when the call fails, with the
    failure's message in ``error``.  A text travels to the judge once for all questions.
    """
    asked = list(dict.fromkeys(questions))
    schema = T.StructType([texts.schema[key], T.StructField("question", T.StringType()),
                           T.StructField("answer", T.StringType()), T.StructField("error", T.StringType())])

    def ask(judge: Answerer, question: str, context: str) -> tuple[str | None, str | None]:
        try:
            answer = judge(question, context)
            return (answer if answer and answer.strip() and answer in context else None), None
        except Exception as exc:
            return None, str(exc) or type(exc).__name__

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        judge = judge_factory()
        for pdf in batches:
            yield pd.DataFrame([(k, q, *ask(judge, q, t)) for k, t in zip(pdf[key], pdf[text]) for q in asked],
                               columns=schema.names)

    return texts.where(F.col(text).isNotNull()).select(key, text).mapInPandas(run, schema)


def _parts(text: str) -> list[str]:
    """Lower-cased words; names such as ``workspaceId`` and ``workspace_id`` give their parts."""
    return [part.lower() for part in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[^\W\d_A-Z]+|[0-9]+", text)]


def rank_passages(question: str, passages: Sequence[str]) -> list[str]:
    """Passages by BM25 for the words of the question, best first; equal ones stay in order."""
    asked, counts = set(_parts(question)), [Counter(_parts(p)) for p in passages]
    mean = sum(c.total() for c in counts) / max(1, len(counts)) or 1.0
    weight = {w: math.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) for w in asked for n in [sum(w in c for c in counts)]}

    def score(own: Counter) -> float:
        norm = 1.2 * (0.25 + 0.75 * own.total() / mean)
        return sum(weight[w] * 2.2 * own[w] / (own[w] + norm) for w in asked & own.keys())

    order = sorted(range(len(passages)), key=lambda i: -score(counts[i]))
    return [passages[i] for i in order]


_LITERAL = r"""(?:"([^"\n]+)"|'([^'\n]+)'|(-?[0-9]+(?:\.[0-9]+)?)\b(?!\s*\.\s*\w))"""


def compared_value(question: str, context: str) -> str | None:
    """Offline stand-in for a model: the constant that code compares the asked name with.

    Neighbouring words of the question make the name: "which workspace id" finds
    ``workspaceId = '7'``, ``'7' = t.workspaceId``, ``workspace_id IN ('7')`` and
    ``col("workspace_id").isin("7")``, but not a comparison with another column, as in a
    join.  The passage that fits the question best is read first, and comment lines last.
    """
    words = re.findall(r"[^\W_]+", question)
    passages = rank_passages(question, re.split(r"\n[ \t\r]*\n", context))
    code = ["\n".join(line for line in p.splitlines() if not re.match(r"\s*(?:--|#)", line)) for p in passages]
    for size in (3, 2):
        names = "|".join("_?".join(words[at:at + size]) for at in range(len(words) - size + 1))
        if not names:
            continue
        column = rf"""\b(?:{names})\b["'`]?[)\]]*(?:\s+as\s+\w+\s*\))?"""
        forms = re.compile(rf"""(?i){column}\s*(?:={{1,3}}|<=>|\.\s*isin\s*\(|\s(?:in\s*\(|like\b))\s*[\[(]*\s*(?:\w*\.?lit\()?{_LITERAL}"""
                           rf"""|{_LITERAL}\)?\s*(?:={{1,3}}|<=>)\s*(?:[\w.]+[(\[])*["'`]?(?:\w+\.)*{column}""")
        for passage in [*code, *passages]:
            if found := forms.search(passage):
                return next(filter(None, found.groups()))
    return None


_WORD = re.compile(r"[^\W\d_]{2,}", re.UNICODE)


class TextQualityAnnotator:
    """Offline stand-in for a model: labels text ``high`` or ``low`` quality.

    The score is the share of word-like tokens, minus the share of repeated lines, of
    pipe-separated fragments (counted twice), of all-capital tokens and of tokens that
    repeat the one before.  Confidence grows with the distance from the threshold.
    """

    def __init__(self, text_col: str = "text", threshold: float = 0.6):
        self.text_col = text_col
        self.threshold = threshold

    def score(self, text: str) -> float:
        tokens = text.split()
        if not tokens:
            return -1.0
        n = len(tokens)
        wordy = sum(1 for t in tokens if _WORD.fullmatch(t.strip(".,;:!?\"'()"))) / n
        lines = [ln.strip() for ln in text.splitlines() if ln.strip()]
        repeated_lines = 1.0 - len(set(lines)) / len(lines) if lines else 0.0
        pipes = text.count(" | ") / n
        shouting = sum(1 for t in tokens if len(t) > 1 and t.isupper()) / n
        stutter = sum(1 for a, b in zip(tokens, tokens[1:]) if a == b) / n
        return wordy - repeated_lines - 2 * pipes - shouting - stutter

    def __call__(self, row: Mapping[str, object]) -> tuple[str, float]:
        text = row.get(self.text_col)
        if text is None:
            raise ValueError("no text")
        score = self.score(str(text))
        label = "high" if score >= self.threshold else "low"
        return label, min(1.0, 0.5 + abs(score - self.threshold))
