"""Model files (YANG text) to statement rows.

Splitting one file into statements is the only per-file Python step of the
catalog build; it runs in `mapInPandas`, one file at a time, and a file that
does not parse yields a single marker row instead of failing the task.
Everything after (groupings, augments, typedef chains, classes) is joins in
`telemetra.plans.models`.

Syntax handled: `keyword [argument] ;` or `keyword [argument] { ... }`;
`//` and `/* */` comments outside quotes; double-quoted strings with
backslash escapes; single-quoted strings verbatim; `+` concatenation of
quoted parts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATEMENT_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("stmt_id", T.IntegerType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("argument", T.StringType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("tree_path", T.StringType()),
])

DATA_NODES = ["container", "list", "leaf", "leaf-list", "anydata", "anyxml"]
_TREE_ROOTS = {"module", "submodule", "grouping"}
_PATCHES = {"augment", "deviation"}
_HIDDEN = {"choice", "case"}

_SPECIAL = set(";{}")
_ESCAPES = {"n": "\n", "t": "\t", '"': '"', "\\": "\\"}


class ModelSyntaxError(ValueError):
    pass


def tokens(text: str):
    """Yield ('word', s), ('str', s) or ('sym', c) tokens, without comments."""
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if c.isspace():
            i += 1
        elif text.startswith("//", i):
            j = text.find("\n", i)
            i = n if j < 0 else j + 1
        elif text.startswith("/*", i):
            j = text.find("*/", i + 2)
            if j < 0:
                raise ModelSyntaxError("unterminated block comment")
            i = j + 2
        elif c in _SPECIAL:
            yield ("sym", c)
            i += 1
        elif c == '"':
            out = []
            i += 1
            while True:
                if i >= n:
                    raise ModelSyntaxError("unterminated string")
                ch = text[i]
                if ch == "\\" and i + 1 < n:
                    out.append(_ESCAPES.get(text[i + 1], "\\" + text[i + 1]))
                    i += 2
                elif ch == '"':
                    i += 1
                    break
                else:
                    out.append(ch)
                    i += 1
            yield ("str", "".join(out))
        elif c == "'":
            j = text.find("'", i + 1)
            if j < 0:
                raise ModelSyntaxError("unterminated string")
            yield ("str", text[i + 1:j])
            i = j + 1
        else:
            j = i
            while j < n and not text[j].isspace() and text[j] not in _SPECIAL and text[j] not in "\"'" \
                    and not text.startswith("//", j) and not text.startswith("/*", j):
                j += 1
            yield ("word", text[i:j])
            i = j


def statements(text: str) -> list[tuple[int, int | None, int, str, str | None]]:
    """Statements of one file in pre-order: (id, parent id, depth, keyword, argument)."""
    toks = list(tokens(text))
    out: list[tuple[int, int | None, int, str, str | None]] = []
    stack: list[int] = []
    i = 0
    n = len(toks)
    while i < n:
        kind, val = toks[i]
        if kind == "sym" and val == "}":
            if not stack:
                raise ModelSyntaxError("unbalanced '}'")
            stack.pop()
            i += 1
            continue
        if kind != "word":
            raise ModelSyntaxError(f"keyword expected, got {val!r}")
        keyword = val
        i += 1
        arg = None
        if i < n and toks[i][0] in ("word", "str"):
            if toks[i][0] == "word":
                arg = toks[i][1]
                i += 1
            else:
                parts = [toks[i][1]]
                i += 1
                while i + 1 < n and toks[i] == ("word", "+") and toks[i + 1][0] == "str":
                    parts.append(toks[i + 1][1])
                    i += 2
                arg = "".join(parts)
        if i >= n or toks[i][0] != "sym" or toks[i][1] == "}":
            raise ModelSyntaxError(f"';' or '{{' expected after {keyword}")
        sid = len(out)
        out.append((sid, stack[-1] if stack else None, len(stack), keyword, arg))
        if toks[i][1] == "{":
            stack.append(sid)
        i += 1
    if stack:
        raise ModelSyntaxError("unbalanced '{'")
    tops = [s for s in out if s[1] is None]
    if len(tops) != 1 or tops[0][3] not in ("module", "submodule"):
        raise ModelSyntaxError("a model file holds exactly one module")
    return out


def tree_places(stmts: list[tuple[int, int | None, int, str, str | None]]) -> list[tuple[int | None, str | None]]:
    """For each statement: the tree it stands in, and its path there; (None, None) outside of any.

    The module's body, every grouping, and every top-level augment and deviation are
    trees of their own, named by their statement id. Choices and cases are steps in
    brackets, since data has none for them but augments name them; a node right
    inside a choice has a case of its own name. `uses` has the path of the node that
    it fills, and what it augments or refines is in the same tree.
    """
    places: list[tuple[int | None, str | None]] = []
    for sid, parent, depth, keyword, argument in stmts:
        tree, path = (None, None) if parent is None else places[parent]
        if keyword in _TREE_ROOTS or (keyword in _PATCHES and depth == 1):
            places.append((sid, ""))
        elif tree is None or keyword not in {"augment", "refine", "deviate", "uses", *_HIDDEN, *DATA_NODES}:
            places.append((None, None))
        elif keyword in ("uses", "deviate"):
            places.append((tree, path))
        elif keyword in _HIDDEN:
            places.append((tree, f"{path}/({argument})"))
        else:
            steps = [step.split(":")[-1] for step in (argument or "").split("/") if step]
            case = [f"({argument})"] if keyword in DATA_NODES and stmts[parent][3] == "choice" else []
            places.append((tree, "/".join([path, *case, *steps])))
    return places


def _split_files(frames):
    for pdf in frames:
        rows = []
        for path, text in zip(pdf["file_path"], pdf["text"]):
            try:
                found = statements(text or "")
                rows += [(path, True, *stmt, *place) for stmt, place in zip(found, tree_places(found))]
            except ModelSyntaxError:
                rows.append((path, False, *[None] * 7))
        out = pd.DataFrame(rows, columns=[f.name for f in STATEMENT_SCHEMA.fields])
        out = out.astype({"stmt_id": "Int32", "parent_id": "Int32", "depth": "Int32", "tree_id": "Int32"})
        yield out


def is_model_file() -> F.Column:
    """A '.yang' file directly in the corpus' top folder (not in a sub-folder)."""
    return F.col("file_path").rlike(r"^([^/]*/)?[^/]+\.yang$")


def split_statements(files: DataFrame) -> DataFrame:
    """Statement rows (with `ok` = false marker rows for files that do not parse)."""
    return files.select("file_path", "text").mapInPandas(_split_files, STATEMENT_SCHEMA)
