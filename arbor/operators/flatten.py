"""Flatten crawled thread lines into one row per post and comment node.

A thread line is one JSON document: a page id with its posts, each post with
its reply tree of any depth.  Spark schemas cannot be recursive, so each line
is walked once, in pre-order, inside an Arrow-batched ``mapInPandas`` task.
The walk is a small per-line helper; deduplication, joins and aggregation of
the resulting node rows all happen in Spark.

Every line produces rows of one of four kinds:

``post`` / ``comment``
    An accepted node.  ``ord`` is its 0-based pre-order position among the
    accepted nodes of the line.
``placeholder``
    A line whose root has no ``posts``: one row for the root id.
``reject``
    A skipped line (``malformed_line``) or a skipped node with its subtree
    (``missing_key``, ``bad_type``, ``bad_time``), with the node's id if known.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.operators.partitioning import spread
from arbor.schemas import DEFAULT_TIME_SQL, THREAD_SUFFIX

WALK_SCHEMA = (
    "src_file STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, kind STRING, reason STRING, "
    "node_h_id STRING, ord INT, post_id STRING, comment_id STRING, parent_id STRING, "
    "depth INT, raw_time STRING, wall_time STRING, like_count INT, comment_count INT"
)

# ISO-8601 text with 'T' or a blank between date and time, optional seconds and
# fraction and an optional 'Z' or numeric offset; a bare date, which can have no
# offset, is midnight.
_ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.][0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?"
)
_SURROGATE = re.compile("[\ud800-\udfff]")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


# One JSON token after optional JSON white space: string, number, literal or punctuation.
_TOKEN = re.compile(
    r'[ \t\n\r]*(?:("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'
    r"|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    r"|(true|false|null)|([{}\[\]:,]))"
)
_LITERALS = {"true": True, "false": False, "null": None}


def _loads_deep(text: str):
    """Strict JSON parsing with an explicit stack, for documents nested too deeply
    for the recursive decoder.  Raises ValueError on anything but one JSON value."""
    pos, end = 0, len(text)
    stack: list[list] = []
    result, have_result = None, False

    def next_token():
        nonlocal pos
        m = _TOKEN.match(text, pos)
        if m is None:
            raise ValueError(f"invalid JSON at {pos}")
        pos = m.end()
        return m

    def emit(value):
        nonlocal result, have_result
        if not stack:
            result, have_result = value, True
        elif stack[-1][0] == "arr":
            stack[-1][1].append(value)
            stack[-1][2] = "after"
        else:
            stack[-1][1][stack[-1][3]] = value
            stack[-1][2] = "after"

    while not have_result:
        m = next_token()
        string, number, literal, punct = m.groups()
        frame = stack[-1] if stack else None
        if frame is not None and frame[0] == "obj" and frame[2] in ("key", "first"):
            if punct == "}" and frame[2] == "first":
                stack.pop()
                emit(frame[1])
                continue
            if string is None:
                raise ValueError("object key expected")
            frame[3] = json.loads(string)
            if next_token().group(4) != ":":
                raise ValueError("':' expected")
            frame[2] = "value"
            continue
        if frame is not None and frame[2] == "after":
            if punct == ",":
                frame[2] = "key" if frame[0] == "obj" else "value"
                continue
            if punct == ("}" if frame[0] == "obj" else "]"):
                stack.pop()
                emit(frame[1])
                continue
            raise ValueError("',' or end of container expected")
        if string is not None:
            emit(json.loads(string))
        elif number is not None:
            emit(float(number) if any(c in number for c in ".eE") else int(number))
        elif literal is not None:
            emit(_LITERALS[literal])
        elif punct == "{":
            stack.append(["obj", {}, "first", None])
        elif punct == "[":
            stack.append(["arr", [], "first_value"])
        elif punct == "]" and frame is not None and frame[0] == "arr" and frame[2] == "first_value":
            stack.pop()
            emit(frame[1])
        else:
            raise ValueError(f"unexpected {punct!r}")
    if text[pos:].strip(" \t\n\r"):
        raise ValueError("extra data")
    return result


def _wall_clock(text: str) -> str | None:
    """'yyyy-MM-dd HH:mm:ss' for ISO-8601 text, fraction and offset dropped."""
    m = _ISO.fullmatch(text)
    if m is None:
        return None
    y, mo, d, h, mi, sec = m.groups()
    h, mi, sec = h or "00", mi or "00", sec or "00"
    try:
        dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec))
    except ValueError:
        return None
    return f"{y}-{mo}-{d} {h}:{mi}:{sec}"


def _node_id(value) -> str | None:
    """The id as text; None if absent or not storable, as with half a surrogate pair."""
    if isinstance(value, str):
        return value if value.isascii() or not _SURROGATE.search(value) else None
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return json.dumps(value)
    return None


def _count_ok(value) -> bool:
    if value is None:
        return True
    return isinstance(value, int) and not isinstance(value, bool) and _INT_MIN <= value <= _INT_MAX


def _check_node(node) -> tuple[str | None, str | None, list, str | None]:
    """Return (reason or None, h_id, children, wall-clock time) for one post or comment node."""
    if not isinstance(node, dict):
        return "missing_key", None, [], None
    h_id = _node_id(node.get("h_id"))
    children = []
    comments = node.get("comments")
    if comments is not None:
        data = comments.get("data") if isinstance(comments, dict) else None
        if not isinstance(data, list):
            return "missing_key", h_id, [], None
        children = data
    if h_id is None:
        return "missing_key", None, [], None
    if not (_count_ok(node.get("up_likes")) and _count_ok(node.get("like_count"))
            and _count_ok(node.get("comment_count"))):
        return "bad_type", h_id, [], None
    raw_time = node.get("created_time")
    wall = None
    if raw_time is not None:
        wall = _wall_clock(raw_time) if isinstance(raw_time, str) else None
        if wall is None:
            return "bad_time", h_id, [], None
    return None, h_id, children, wall


def walk_line(line: str | None):
    """Yield (kind, reason, node_h_id, ord, post_id, comment_id, parent_id, depth,
    raw_time, wall_time, like_count, comment_count) for one thread line."""
    try:
        root = json.loads(line, parse_constant=_reject_constant) if line is not None else None
    except RecursionError:
        try:
            root = _loads_deep(line)
        except ValueError:
            root = None
    except ValueError:
        root = None
    if not isinstance(root, dict):
        yield ("reject", "malformed_line", None) + (None,) * 9
        return
    root_id = _node_id(root.get("h_id"))
    if root_id is None:
        yield ("reject", "missing_key", None) + (None,) * 9
        return
    posts = root.get("posts")
    if posts is None:
        yield ("placeholder", None, None, 0, root_id, None, None, 0, None, None, 0, 0)
        return
    data = posts.get("data") if isinstance(posts, dict) else None
    if not isinstance(data, list):
        yield ("reject", "missing_key", root_id) + (None,) * 9
        return
    order = 0
    # Explicit stack: trees may be far deeper than Python's recursion limit.
    stack = [(node, 0, None, None) for node in reversed(data)]
    while stack:
        node, depth, post_id, parent_id = stack.pop()
        reason, h_id, children, wall = _check_node(node)
        if reason is not None:
            yield ("reject", reason, h_id) + (None,) * 9
            continue
        raw_time = node.get("created_time")
        likes = max(node.get("up_likes") or 0, node.get("like_count") or 0)
        replies = node.get("comment_count") or 0
        if depth == 0:
            post_id = h_id
        yield (
            "post" if depth == 0 else "comment", None, h_id, order, post_id,
            h_id if depth > 0 else None, parent_id, depth, raw_time, wall, likes, replies,
        )
        order += 1
        child_parent = h_id if depth > 0 else None
        stack.extend((child, depth + 1, post_id, child_parent) for child in reversed(children))


_COLUMNS = ["kind", "reason", "node_h_id", "ord", "post_id", "comment_id", "parent_id",
            "depth", "raw_time", "wall_time", "like_count", "comment_count"]
_INT_COLUMNS = {"ord", "depth", "like_count", "comment_count"}


# Rows that are put into one frame.  Lines differ in size by orders of magnitude, so frames follow rows, not lines.
WALKED_ROWS = 10_000


def _walked_frame(pdf: pd.DataFrame, source: list[int], rows: list[tuple]) -> pd.DataFrame:
    """The walked ``rows`` with the origin of the lines they come from."""
    idx = np.asarray(source, dtype=np.int64)
    out = {
        "src_file": pd.Series(pdf["src_file"].to_numpy(dtype=object)[idx], dtype="object"),
        "line_no": pd.array(pdf["line_no"].to_numpy()[idx], dtype="Int64"),
        "landed_at": pd.Series(pdf["landed_at"].to_numpy()[idx]),
    }
    for name, values in zip(_COLUMNS, zip(*rows)):
        if name in _INT_COLUMNS:
            out[name] = pd.array(list(values), dtype="Int32")
        else:
            out[name] = pd.Series(list(values), dtype="object")
    return pd.DataFrame(out)


def _walk_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        source, rows = [], []
        for i, line in enumerate(pdf["line"]):
            for row in walk_line(line):
                source.append(i)
                rows.append(row)
                if len(rows) == WALKED_ROWS:
                    yield _walked_frame(pdf, source, rows)
                    source, rows = [], []
        if rows:
            yield _walked_frame(pdf, source, rows)


def walk_threads(thread_lines: DataFrame, suffix: str = THREAD_SUFFIX) -> DataFrame:
    """Walk every line of files ending in ``suffix``; rows of all four kinds.

    Works on batch and streaming DataFrames alike.
    """
    lines = thread_lines.where(F.col("src_file").endswith(suffix)).select(
        "src_file", "line_no", "landed_at", "line")
    if not lines.isStreaming:
        lines = spread(lines, "src_file", "line_no")
    walked = lines.mapInPandas(_walk_batches, WALK_SCHEMA)
    return walked.withColumn("created_time", F.col("wall_time").cast("timestamp_ntz"))


def nodes_of(walked: DataFrame) -> DataFrame:
    """Accepted post and comment nodes with lineage, before any deduplication."""
    return walked.where(F.col("kind").isin("post", "comment")).select(
        "src_file", "line_no", "landed_at", "ord", "post_id", "comment_id", "parent_id", "depth",
        "raw_time",
        F.coalesce("created_time", F.expr(DEFAULT_TIME_SQL)).alias("created_time"),
        "like_count", "comment_count",
    )


def placeholders_of(walked: DataFrame) -> DataFrame:
    return walked.where(F.col("kind") == "placeholder").select(
        "src_file", "line_no", "landed_at", "ord", "post_id", "comment_id", "parent_id", "depth",
        "raw_time", F.expr(DEFAULT_TIME_SQL).alias("created_time"), "like_count", "comment_count",
    )


def rejects_of(walked: DataFrame) -> DataFrame:
    return walked.where(F.col("kind") == "reject").select(
        "src_file", "line_no", "reason", "node_h_id")
