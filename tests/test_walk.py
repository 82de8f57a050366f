"""The per-line walk: acceptance rules, pre-order, defaults and rejects."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from arbor.operators import flatten
from arbor.operators.flatten import walk_line
from tests.fixtures import GOLDEN_LINES


def rows(line):
    return list(walk_line(line))


def kinds(line):
    return [(r[0], r[1]) for r in rows(line)]


def test_golden_line_is_walked_in_pre_order():
    out = rows(GOLDEN_LINES[0])
    assert [r[2] for r in out] == ["P1", "c1", "c2", "c3", "c5", "c4", "c6"]
    assert [r[3] for r in out] == list(range(7))
    assert [r[7] for r in out] == [0, 1, 2, 3, 1, 1, 1]
    # parent of depth-1 comments is NULL, deeper ones point at the comment above
    assert [r[6] for r in out] == [None, None, "c1", "c2", None, None, None]
    # like_count is the larger of up_likes and like_count; absent beats negative
    assert [r[10] for r in out] == [100, 5, 1, 0, 0, 0, 0]


def test_time_keeps_wall_clock_and_drops_fraction_and_offset():
    out = rows(GOLDEN_LINES[2])
    times = {r[2]: r[9] for r in out}
    assert times["c7"] == "2018-01-10 00:00:00"
    assert times["C1"] == "2018-01-10 23:30:00"


def test_times_without_seconds_and_dates_with_an_offset():
    def walked(time):
        row = rows('{"h_id":"pg","posts":{"data":[{"h_id":"p","created_time":"%s"}]}}' % time)[0]
        return row[1] or row[9]

    assert walked("2018-01-10T08:00Z") == walked("2018-01-10 08:00") == "2018-01-10 08:00:00"
    assert walked("2018-01-10") == "2018-01-10 00:00:00"
    assert walked("2018-01-10+0000") == walked("2018-01-10Z") == walked("2018-01-10T08") == "bad_time"


def test_ids_that_cannot_be_stored_are_rejected_alone():
    # Half a surrogate pair, made up for this test.
    line = r'{"h_id":"pg","posts":{"data":[{"h_id":"p\ud83d"},{"h_id":"q\ud83d\ude00"}]}}'
    assert [(r[0], r[2]) for r in rows(line)] == [("reject", None), ("post", "q\U0001f600")]
    assert rows(r'{"h_id":"\ud83d","posts":{"data":[]}}')[0][:3] == ("reject", "missing_key", None)


def test_malformed_lines_are_rejected():
    for line in ['{"h_id":"pg5","posts":', '{"h_id":"pg6"} trailing', "", "   ",
                 "{'h_id': 'x'}", '{"h_id":"x","posts":{"data":[{"h_id":"p","like_count":NaN}]}}',
                 "[1, 2]", None]:
        assert kinds(line) == [("reject", "malformed_line")], line


def test_root_without_posts_is_a_placeholder_and_its_comments_are_ignored():
    assert rows(GOLDEN_LINES[3]) == [("placeholder", None, None, 0, "pg3", None, None, 0, None, None, 0, 0)]
    assert rows('{"h_id":"pg9","posts":null}')[0][0] == "placeholder"


def test_empty_posts_gives_nothing():
    assert rows(GOLDEN_LINES[4]) == []


def test_bad_nodes_are_skipped_with_their_subtree():
    line = ('{"h_id":"pg","posts":{"data":[{"h_id":"p","comments":{"data":['
            '{"h_id":"a","like_count":"5","comments":{"data":[{"h_id":"a1"}]}},'
            '{"created_time":"2018-01-01T00:00:00Z"},'
            '{"h_id":"b","created_time":"unknown"},'
            '{"h_id":"c","comments":{"other":[]}},'
            '{"h_id":"d","comment_count":true},'
            '{"h_id":"e","comment_count":null,"like_count":null,"created_time":null}]}}]}}')
    out = rows(line)
    assert [(r[0], r[1], r[2]) for r in out] == [
        ("post", None, "p"), ("reject", "bad_type", "a"), ("reject", "missing_key", None),
        ("reject", "bad_time", "b"), ("reject", "missing_key", "c"), ("reject", "bad_type", "d"),
        ("comment", None, "e"),
    ]
    kept = [r for r in out if r[0] != "reject"]
    assert [r[3] for r in kept] == [0, 1]
    assert kept[1][8:] == (None, None, 0, 0)


def test_missing_key_wins_over_other_faults():
    line = '{"h_id":"pg","posts":{"data":[{"like_count":"x","created_time":"bad"}]}}'
    assert kinds(line) == [("reject", "missing_key")]


def test_root_without_id_or_posts_data():
    assert rows('{"posts":{"data":[]}}')[0][:3] == ("reject", "missing_key", None)
    assert rows('{"h_id":"pg","posts":{"items":[]}}')[0][:3] == ("reject", "missing_key", "pg")


def test_depth_has_no_limit():
    depth = 400
    node = '{"h_id":"leaf"}'
    for i in range(depth, 0, -1):
        node = '{"h_id":"n%d","comments":{"data":[%s]}}' % (i, node)
    line = '{"h_id":"pg","posts":{"data":[{"h_id":"p","comments":{"data":[%s]}}]}}' % node
    out = rows(line)
    assert len(out) == depth + 2
    assert out[-1][2] == "leaf" and out[-1][7] == depth + 1


def test_nesting_beyond_the_recursive_decoder():
    depth = 20000
    node = '{"h_id":"leaf"}'
    for i in range(depth, 0, -1):
        node = '{"h_id":"n%d","comments":{"data":[%s]}}' % (i, node)
    line = '{"h_id":"pg","posts":{"data":[{"h_id":"p","comments":{"data":[%s]}}]}}' % node
    out = rows(line)
    assert len(out) == depth + 2 and out[-1][7] == depth + 1


def test_deep_parser_agrees_with_json_module():
    import json

    from arbor.operators.flatten import _loads_deep

    def strict(text):
        def no_constants(name):
            raise ValueError(name)
        try:
            return json.loads(text, parse_constant=no_constants)
        except ValueError:
            return "rejected"

    def deep(text):
        try:
            return _loads_deep(text)
        except ValueError:
            return "rejected"

    cases = ['{"a":1}', '{"a":[1,2,{"b":null}],"c":"x\\u00e9"}', "[]", "{}", '{"a":1} x', '{"a":NaN}',
             "{'a':1}", '{"a":}', '{"a":1,}', "[1,]", '  {"a" : [ ] }  ', '{"a":1,"a":2}', '"s"',
             "1.5e3", "-0", '{"a":"\x01"}', "", "   ", '{"a":true,"b":false}', "[[[]]]", '{"a"}']
    for case in cases:
        assert deep(case) == strict(case), case


def test_frames_stay_small_however_many_comments_a_line_has(monkeypatch):
    monkeypatch.setattr(flatten, "WALKED_ROWS", 3)
    lines = pd.DataFrame({"src_file": ["a", "b"], "line_no": [1, 2], "landed_at": pd.Timestamp(0), "line": GOLDEN_LINES[:2]})
    frames = list(flatten._walk_batches(iter([lines])))
    assert max(map(len, frames)) == 3
    walked = [(file, row[2]) for file, line in zip("ab", GOLDEN_LINES) for row in walk_line(line)]
    assert [(r.src_file, r.node_h_id) for frame in frames for r in frame.itertuples()] == walked


def test_long_lines_reach_the_workers_in_small_batches(spark):
    def sizes(batches):
        for pdf in batches:
            yield pd.DataFrame({"chars": [int(pdf["line"].str.len().sum())]})

    lines = spark.range(0, 100, 1, 1).select(F.repeat(F.lit("x"), 500_000).alias("line"))
    chars = [r.chars for r in lines.mapInPandas(sizes, "chars long").collect()]
    assert sum(chars) == 50_000_000
    assert max(chars) < 10_000_000
