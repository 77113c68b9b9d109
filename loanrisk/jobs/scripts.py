"""Run ad hoc SQL scripts against the stored loan table."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import NumericType

from loanrisk.jobs.outputs import Outputs
from loanrisk.operators.small_tables import materialize
from loanrisk.sources import exports
from loanrisk.sources.catalog import held_still
from loanrisk.sources.stored_table import StoredTable

# Columns that identify the source result of each row in a union.
RESULT_KEYS = ("stage", "statement_no")

# Semicolons end a statement, except within comments and quotes.
_QUOTED = r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_OUTSIDE_COMMENTS = re.compile(rf"--[^\n]*|/\*|{_QUOTED}|.", re.DOTALL)
_INSIDE_COMMENTS = re.compile(r"/\*|\*/|.", re.DOTALL)


def split_statements(script: str) -> list[str]:
    """Split a script into statements, skipping comment-only ones. Supports nested comments."""
    statements = []
    start = 0
    pos = 0
    comment_depth = 0
    has_code = False
    while pos < len(script):
        token = (_INSIDE_COMMENTS if comment_depth else _OUTSIDE_COMMENTS).match(
            script, pos
        )[0]
        pos += len(token)
        if comment_depth or token == "/*":
            comment_depth += (token == "/*") - (token == "*/")
        elif token == ";":
            statements += [script[start : pos - 1].strip()] * has_code
            start, has_code = pos, False
        elif not (token.isspace() or token.startswith("--")):
            has_code = True
    if comment_depth:
        raise ValueError("The script ends within a comment")
    return statements + [script[start:].strip()] * has_code


def run_script(
    script: str, out: Outputs, name: str = "script", loans: StoredTable | None = None
) -> list[DataFrame]:
    """Run the statements in order against a snapshot of ``loans_master`` and return the results.

    Uses the output folder's loan table unless ``loans`` is given. Each result is also written as
    CSV to ``sql/<name>/statement_<number>``, with arrays, maps and structs serialized as JSON.
    Duplicate column names get a numeric suffix.
    """
    statements = split_statements(script)
    if not statements:
        raise ValueError("The script has no statement")
    results, folder = [], out.folder(f"sql/{name}")
    with held_still(loans or out.loans()):
        for statement_no, statement in enumerate(statements, 1):
            result = out.spark.sql(statement)
            if result.columns:
                result = materialize(result.toDF(*_deduplicate_names(result.columns)))
                exports.write_rows(
                    _cast_for_csv(result), folder, f"statement_{statement_no}"
                )
            results.append(result)
    return results


def union_results(stages: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """Union the statement results of all stages by column name, tagged with ``RESULT_KEYS``.

    A column whose type differs between results is cast to string, unless it is always numeric.
    """
    results, types_by_column = [], defaultdict(set)
    for stage, stage_results in stages.items():
        for statement_no, result in enumerate(stage_results, 1):
            labelled = result.select(lit(stage), lit(statement_no), "*")
            results.append(
                labelled.toDF(*_deduplicate_names(result.columns, RESULT_KEYS))
            )
            for field in results[-1].schema:
                is_numeric = isinstance(field.dataType, NumericType)
                type_name = "number" if is_numeric else field.dataType.simpleString()
                types_by_column[field.name.lower()] |= {type_name} - {"void"}

    def align_type(name: str) -> Column:
        has_conflict = len(types_by_column[name.lower()]) > 1
        return (
            _quoted_col(name).cast("string").alias(name)
            if has_conflict
            else _quoted_col(name)
        )

    aligned = (result.select(*map(align_type, result.columns)) for result in results)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), aligned
    )


def _deduplicate_names(
    names: Iterable[str], leading_names: Sequence[str] = ()
) -> list[str]:
    unique_names = list(leading_names)
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in map(str.lower, unique_names):
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names.append(candidate)
    return unique_names


def _cast_for_csv(df: DataFrame) -> DataFrame:
    """Convert columns with types that CSV does not support to strings."""
    columns = []
    for name, dtype in df.dtypes:
        column = _quoted_col(name)
        if dtype.startswith(("array", "map", "struct", "variant")):
            column = to_json(column)
        elif dtype.startswith(("void", "interval")):
            column = column.cast("string")
        columns.append(column.alias(name))
    return df.select(columns)


def _quoted_col(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))
