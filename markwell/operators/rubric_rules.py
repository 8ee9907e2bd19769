"""Offline rubric grading with a rule table instead of a language model.

A rule gives an item a score when its patterns hold: ``all_of`` must all match,
``none_of`` must not match, ``in_order`` must match in sequence and at least
``min_count`` of ``count_of`` must match.  Scope ``cell`` tests one cell at a time
(the evidence is the first matching cell); scope ``submission`` tests the whole
submission (the evidence is the first cell matching any required pattern).  The
highest matching level of an item wins; no match scores 0.  Patterns are matched
case-insensitively against code with line comments removed, unless ``raw`` is set,
and use only syntax that Java and Python regular expressions share.  When a notebook
has 'Question k' headings, an item only sees the cells under its own question, except
rules marked ``whole_notebook`` (properties of the entire job).

The rules approximate a reviewer's judgement on typical answers; they make no claim
to match one.  ``grade_cells`` compiles the table into built-in Spark expressions
over each submission's cell array (literal patterns, no Python worker);
``grade_text`` applies the same table in Python for single prompts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markwell.sources.notebooks import question_of_cells


@dataclass(frozen=True)
class Rule:
    item_id: str
    score: float
    criterion: str
    scope: str = "cell"
    all_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()
    in_order: tuple[str, ...] = ()
    count_of: tuple[str, ...] = ()
    min_count: int = 0
    raw: bool = False
    reads_markdown: bool = False
    whole_notebook: bool = False


VIEW = r"create\s+(or\s+replace\s+)?(global\s+)?temp(orary)?\s+view\s+`?workloads|createorreplacetempview\s*\(\s*[\"']workloads"
SCHEMA_SHOWN = r"\bdescribe\b|printschema\s*\(|\.schema\b"
SUM_HOURS = r"sum\s*\(\s*[\w.]*nodehours\s*\)"
GROUP_DATE = r"group\s+by\s+[^;]*\bdate\b|groupby\s*\(\s*[\"']date"
ORDERED = r"order\s+by|orderby\s*\(|\.sort\s*\("
TOP_FILTER = r"(rn|rank|rk|row_num\w*)\s*(<=\s*2|<\s*3)\b"
LEARNER = r"(randomforest|decisiontree|gbt|linear)regressor\s*\(|linearregression\s*\("
OTHER_LIBRARY = r"\bsklearn\b|\bxgboost\b|\blightgbm\b"
LOOP_MODELS = r"for\s+\w+\s*(,\s*\w+\s*)?in\s+[\w.]*(algorithms|models|learners|estimators)\w*"
TUNING = r"crossvalidator\s*\(|trainvalidationsplit\s*\(|paramgridbuilder\s*\("

# The rule table: one row per (item, level), highest level first within an item.
RULES: tuple[Rule, ...] = (
    Rule("sql_1", 15.0, "view created and schema shown", "submission", all_of=(VIEW, SCHEMA_SHOWN)),
    Rule("sql_1", 7.5, "view created, schema not shown", "submission", all_of=(VIEW,)),
    Rule("sql_2", 15.0, "distinct ids only", all_of=(r"select\s+distinct\s+[\w.]*workspaceid\s+from",),
         none_of=(r"\b(count|sum|avg|min|max)\s*\(", r"\bwhere\b", r"\bgroup\s+by\b")),
    Rule("sql_3", 15.0, "exact distinct count of cluster ids",
         all_of=(r"count\s*\(\s*distinct\s+[\w.]*clusterid",)),
    Rule("sql_4", 15.0, "filtered, grouped by date and ordered",
         all_of=(SUM_HOURS, r"workspaceid\s*=", GROUP_DATE, ORDERED)),
    Rule("sql_4", 12.0, "unordered or grouped by date only", all_of=(SUM_HOURS, GROUP_DATE)),
    Rule("sql_5", 15.0, "filtered to interactive, grouped by day and version",
         all_of=(SUM_HOURS, r"workloadtype", r"sparkversion", r"group\s+by|groupby\s*\(")),
    Rule("sql_6", 25.0, "ranking window",
         all_of=(r"(row_number|rank|dense_rank)\s*\(\s*\)\s*over\s*\(\s*partition\s+by", TOP_FILTER)),
    Rule("sql_6", 20.0, "correlated subquery",
         in_order=(r"\(\s*select\s+count\s*\(", r"where", r"\)\s*<\s*(2|3)\b")),
    Rule("sql_6", 10.0, "grouped by part only", all_of=(r"group\s+by\s+[\w.]*partkey\b", r"max\s*\(")),
    Rule("opt_1", 1.0, "partition count 1 or 4",
         all_of=(r"shuffle\.partitions[\"']?\s*,\s*[\"']?(1|4)[\"']?\s*\)",)),
    Rule("opt_2", 1.0, "client built once per partition", in_order=(r"client\s*\(", r"for\s+\w+\s+in\s+\w+")),
    Rule("opt_3", 1.0, "lookup applied to the dimension",
         all_of=(r"(cit|dim)\w*\s*\.\s*withcolumn\s*\([^)]*lookup",), none_of=(r"\.join\s*\(",)),
    Rule("opt_4", 1.0, "dimension broadcast", all_of=(r"\bbroadcast\s*\(",)),
    Rule("opt_5", 1.0, "no needless repartition before the write", "submission",
         all_of=(r"\.write\b",), none_of=(r"repartition\s*\(\s*(sc\.defaultparallelism|[\"']zip_code)",)),
    Rule("opt_6", 1.0, "null-state filter before the lookup",
         all_of=(r"state_abv[\"')\]]*\s*\)?\s*\.\s*isnotnull|state_abv\s+is\s+not\s+null",)),
    Rule("opt_7", 1.0, "one job of at most two stages", "submission", whole_notebook=True,
         all_of=(r"\.write\b",), none_of=(r"\.cache\s*\(\s*\)", r"\.persist\s*\(", r"\.count\s*\(\s*\)",
                                          r"\.collect\s*\(")),
    Rule("opt_8", 1.0, "input schemas declared", "submission",
         all_of=(r"read\s*\.\s*schema\s*\(",), none_of=(r"inferschema[\"']?\s*,\s*(true|[\"']true)",)),
    Rule("ml_1", 5.0, "split with the engine", all_of=(r"randomsplit\s*\(",)),
    Rule("ml_2", 30.0, "engine's own learners", all_of=(LEARNER, r"\.fit\s*\("), none_of=(OTHER_LIBRARY,)),
    Rule("ml_2", 20.0, "another library", all_of=(OTHER_LIBRARY, r"\.fit\s*\(")),
    Rule("ml_3", 30.0, "compared and tuned", "submission", all_of=(LOOP_MODELS, TUNING)),
    Rule("ml_3", 25.0, "compared only", "submission", all_of=(LOOP_MODELS,)),
    Rule("ml_3", 20.0, "tuned only", "submission", all_of=(TUNING,)),
    Rule("ml_3", 15.0, "one default model", "submission", all_of=(LEARNER, r"\.fit\s*\(")),
    Rule("ml_4", 5.0, "reported and explained", raw=True,
         all_of=(r"evaluate\s*\([^\n]*test", r"print\s*\(", r"#\s*\w+"), none_of=(r"transform\s*\(\s*train",)),
    Rule("ml_4", 2.5, "reported only", all_of=(r"evaluate\s*\([^\n]*test",), none_of=(r"transform\s*\(\s*train",)),
    Rule("ml_5", 10.0, "model, parameters and metrics logged",
         all_of=(r"log_model\s*\(", r"log_params?\s*\(", r"log_metrics?\s*\(")),
    Rule("ml_5", 7.5, "one of the three missing",
         count_of=(r"log_model\s*\(", r"log_params?\s*\(", r"log_metrics?\s*\("), min_count=2),
    Rule("ext_1", 1.0, "creates the view and shows its schema", all_of=(VIEW,)),
    Rule("ext_2", 1.0, "lists distinct workspace ids", all_of=(r"select\s+distinct\s+[\w.]*workspaceid",)),
)

SECTION_OF = {"sql": "sql", "opt": "optimization", "ml": "ml", "ext": "sql"}
HEADING = r"^[# ]*Question ([0-9]+)$"


def question_number(item_id: str) -> int:
    """The notebook question an item grades: its number within the section ('sql_4' -> 4);
    the extraction items ask for the snippets of questions 1 and 2."""
    return int(item_id.rsplit("_", 1)[1])
COMMENT_LINES = r"(?m)(--|#).*$"


def rules_for(section: str, include_unscored: bool = False) -> list[Rule]:
    out = [r for r in RULES if SECTION_OF[r.item_id.split("_")[0]] == section]
    if not include_unscored:
        out = [r for r in out if not r.item_id.startswith("ext_")]
    return out


def _rx(pattern: str) -> str:
    return "(?i)" + pattern


def _text_match(text: Column, raw_text: Column, rule: Rule) -> Column:
    t = raw_text if rule.raw else text
    cond = F.lit(True)
    for p in rule.all_of:
        cond = cond & t.rlike(_rx(p))
    for p in rule.none_of:
        cond = cond & ~t.rlike(_rx(p))
    if rule.in_order:
        cond = cond & t.rlike(_rx(r"[\s\S]*?".join(f"(?:{p})" for p in rule.in_order)))
    if rule.count_of:
        hits = sum((F.when(t.rlike(_rx(p)), 1).otherwise(0) for p in rule.count_of), F.lit(0))
        cond = cond & (hits >= rule.min_count)
    return cond


def _stripped(source: Column) -> Column:
    return F.regexp_replace(source, COMMENT_LINES, "")


def _evidence_patterns(rule: Rule) -> tuple[str, ...]:
    return rule.all_of or rule.in_order or rule.count_of


def grade_cells(subs: DataFrame, section: str, include_unscored: bool = False,
                keys: Sequence[str] = ("submission_id",)) -> DataFrame:
    """Score every rule item of ``section`` for each submission row (``submission_id``,
    ``cells``); one output row per (submission, item): score, code_snippet (evidence),
    explanation (criterion of the winning level) and reasoning."""
    graded = _tagged_cells(subs, keys).select(*keys, F.inline(_item_grades(section, include_unscored)))
    return graded.withColumn("reasoning", F.concat(F.lit("offline rules: "), F.col("explanation")))


def grade_sections(subs: DataFrame, sections: Sequence[str], keys: Sequence[str] = ("submission_id",)) -> DataFrame:
    """Like ``grade_cells`` for submissions of several sections, which are read and parsed
    once; ``section`` picks the items of each.  Other sections get no rows."""
    grades = F.coalesce(*[F.when(F.col("section") == section, _item_grades(section)) for section in sections])
    return _tagged_cells(subs, [*keys, "section"]).select(*keys, "section", F.inline(grades))


def _tagged_cells(subs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each cell with its question and its comment-stripped code, computed once in a
    projection of its own before the rules read it."""
    return (subs.where(F.col("cells").isNotNull())
            .select(*keys, F.transform(question_of_cells(F.col("cells")), lambda c: F.struct(
                c["cell_no"].alias("cell_no"), c["cell_type"].alias("cell_type"), c["source"].alias("source"),
                c["question"].alias("question"), _stripped(c["source"]).alias("code"))).alias("_cells"))
            .withColumn("_has_q", F.exists("_cells", lambda c: c["question"].isNotNull())))


def _item_grades(section: str, include_unscored: bool = False) -> Column:
    """Array with the grade of every item of ``section``, from the tagged cells of a row."""
    rules = rules_for(section, include_unscored)
    items: dict[str, list[Rule]] = {}
    for r in rules:
        items.setdefault(r.item_id, []).append(r)

    def visible(rule: Rule) -> Column:
        keep = ["code", "markdown"] if rule.reads_markdown or section == "ml" else ["code"]
        typed = F.filter("_cells", lambda c: c["cell_type"].isin(*keep))
        own = F.filter(typed, lambda c: c["question"] == F.lit(question_number(rule.item_id)))
        return typed if rule.whole_notebook else F.when(F.col("_has_q"), own).otherwise(typed)

    results = []
    for item_id, levels in items.items():
        levels = sorted(levels, key=lambda r: -r.score)
        score = F.lit(0.0)
        snippet = F.lit(None).cast("string")
        criterion = F.lit("no rule matched")
        for rule in reversed(levels):
            cells = visible(rule)
            if rule.scope == "submission":
                raw = F.array_join(F.transform(cells, lambda c: c["source"]), "\n")
                code = F.array_join(F.transform(cells, lambda c: c["code"]), "\n")
                hit = _text_match(code, raw, rule)
                any_required = _rx("|".join(f"(?:{p})" for p in _evidence_patterns(rule)))
                ev = F.filter(cells, lambda c: c["code"].rlike(any_required))
                first = F.try_element_at(ev, F.lit(1))["source"]
            else:
                matching = F.filter(cells, lambda c: _text_match(c["code"], c["source"], rule))
                hit = F.size(matching) > 0
                first = F.try_element_at(matching, F.lit(1))["source"]
            score = F.when(hit, F.lit(rule.score)).otherwise(score)
            snippet = F.when(hit, first).otherwise(snippet)
            criterion = F.when(hit, F.lit(rule.criterion)).otherwise(criterion)
        results.append(F.struct(F.lit(item_id).alias("item_id"), score.alias("score"),
                                snippet.alias("code_snippet"), criterion.alias("explanation")))
    return F.array(*results)


# ----------------------------------------------------------------- Python form

def _py_match(text: str, raw: str, rule: Rule) -> bool:
    t = raw if rule.raw else text
    flags = re.IGNORECASE
    if any(not re.search(p, t, flags) for p in rule.all_of):
        return False
    if any(re.search(p, t, flags) for p in rule.none_of):
        return False
    if rule.in_order and not re.search(r"[\s\S]*?".join(f"(?:{p})" for p in rule.in_order), t, flags):
        return False
    if rule.count_of and sum(1 for p in rule.count_of if re.search(p, t, flags)) < rule.min_count:
        return False
    return True


def _py_strip(source: str) -> str:
    return re.sub(r"(--|#).*$", "", source, flags=re.MULTILINE)


def _questions(cells: Sequence[tuple[str, str]]) -> list[int | None]:
    current, out = None, []
    for kind, source in cells:
        if kind == "markdown":
            m = re.match(HEADING, (source or "").split("\n")[0])
            if m:
                current = int(m.group(1))
        out.append(current)
    return out


def grade_text(item_id: str, cells: Sequence[tuple[str, str]]) -> tuple[float, str | None, str]:
    """Apply the rule table to one item over ``(cell_type, source)`` pairs in cell order;
    returns ``(score, evidence, criterion)``.  Like ``grade_cells``, an item sees only
    the cells under its own question heading when the notebook has headings."""
    levels = sorted([r for r in RULES if r.item_id == item_id], key=lambda r: -r.score)
    if not levels:
        raise KeyError(f"no rules for item {item_id!r}")
    questions = _questions(cells)
    scoped = any(q is not None for q in questions)
    target = question_number(item_id)
    for rule in levels:
        keep = {"code", "markdown"} if rule.reads_markdown or item_id.startswith("ml_") else {"code"}
        visible = [s for (t, s), q in zip(cells, questions)
                   if t in keep and (rule.whole_notebook or not scoped or q == target)]
        if rule.scope == "submission":
            whole = "\n".join(visible)
            if _py_match(_py_strip(whole), whole, rule):
                ev = next((s for s in visible if any(re.search(p, _py_strip(s), re.IGNORECASE)
                                                     for p in _evidence_patterns(rule))), None)
                return rule.score, ev, rule.criterion
        else:
            for s in visible:
                if _py_match(_py_strip(s), s, rule):
                    return rule.score, s, rule.criterion
    return 0.0, None, "no rule matched"
