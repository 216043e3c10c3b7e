"""Test form post and relay message jobs against reference implementations. The edge-case inputs are synthetic."""

import json
import re
from collections import defaultdict
from urllib.parse import unquote_plus

import pytest

from rookwork.plans import events, events_sql
from rookwork.sources.datasets import read_quarantine
from tests.support import (
    assert_same_rows,
    generate_corrupted_texts,
    land,
    run_sql,
    read_landed_rows,
)

EDGE_CASE_BODIES = [
    "issue=a%26b+c&status=x&status=y&metadata=new",
    "key=10&metadata=existing&issue=100%&status=%zz%4&assignee=%E2%99%9E%FF%E2%82%ED%A0%80",
    "metadata=new&key=99&issue=a=b&Status=no&status&%69ssue=encoded+name",
    "metadata=existing&issue=+no+key+",
    "metadata=existing&key=%2B1&assignee=",
    "metadata=existing&key=2147483647",
    "metadata=new&issue=beyond+32+bits",
    "metadata=new&key=2147483648",
    "metadata=new&key=",
    "metadata=new&key=+1",
    "metadata=New",
    "&&=&",
    "",
    None,
]


def decoded(post):
    fields = dict(
        field.split("=", 1)
        for field in map(unquote_plus, (post["body"] or "").split("&"))
        if "=" in field
    )
    key = fields.get("key", "-1")
    key = (
        int(key)
        if re.fullmatch(r"[+-]?[0-9]+", key) and -(2**31) <= int(key) < 2**31
        else None
    )
    text_fields = (
        fields.get(name, "") for name in ("issue", "status", "assignee", "metadata")
    )
    return (post["seq"], post["tracker_id"], key, *text_fields, key is None)


def reference_issue_rows(posts):
    trackers = defaultdict(lambda: dict.fromkeys([1, 2], ("", "", "Default", None)))
    for seq, tracker_id, key, *text_fields, metadata, rejected in sorted(
        set(map(decoded, posts))
    ):
        issues = trackers[tracker_id]
        if not rejected and metadata in ("new", "existing"):
            issues[max(issues) + 1 if metadata == "new" else key] = (*text_fields, seq)
    return [
        (tracker_id, key, *row)
        for tracker_id, issues in trackers.items()
        for key, row in issues.items()
    ]


@pytest.fixture(scope="module")
def posts_dir(spark, small_dir, tmp_path_factory):
    edge_case_posts = [
        (2**40 * n, -5, body) for n, body in enumerate(EDGE_CASE_BODIES, start=1)
    ] + [(-1, -6, "key=x")]
    fragments = [*"%&=+-é", "", "%E2", "%80", "%ED%A0", "%F0%9F", "%26", "%3D"]
    bodies = generate_corrupted_texts(
        "key=3&issue=%E2%99%9E+x&status=y&metadata=existing", fragments, count=3000
    )
    edge_case_posts += [(-n, -7, body) for n, body in enumerate(bodies, start=2)]
    return land(
        tmp_path_factory.mktemp("posts"),
        form_posts=read_landed_rows(small_dir, "form_posts") + edge_case_posts * 2,
    )


def test_form_post_decoding_matches_stdlib(spark, posts_dir):
    expected = set(map(decoded, read_landed_rows(posts_dir, "form_posts")))
    assert_same_rows(events.decode_form_posts(spark, posts_dir), expected)


@pytest.mark.parametrize(
    "job", [events.issue_state, events.issue_state_stream], ids=lambda job: job.__name__
)
def test_issue_state_matches_sequential_replay(spark, posts_dir, location, job):
    posts = read_landed_rows(posts_dir, "form_posts")
    assert_same_rows(job(spark, posts_dir, location.path), reference_issue_rows(posts))
    quarantined_df = read_quarantine(location, "form_posts").select("seq")
    assert_same_rows(
        quarantined_df, {(post["seq"],) for post in posts if decoded(post)[-1]}
    )


def make_message(seq, room, connection, body, game="race"):
    text = json.dumps(body) if isinstance(body, dict) else body
    return (
        seq * 2**38,
        room,
        game,
        connection,
        "close" if body is None else "text",
        text,
    )


def at(x, y, target=None, v=(0, 0), **extra_fields):
    return {
        "local": [{"r": [x, y], "v": v, **extra_fields}, "ignored"],
        "global": target,
    }


EDGE_CASE_MESSAGES = [
    make_message(1, -1, "a", at(400, 439.5, {"id": 1, "p": [0, 0], "r": 5})),
    make_message(2, -1, "b", at(3, 4)),
    make_message(3, -1, "b", at(3, 3.9, chat='say "hi",\n♞')),
    make_message(4, -1, "B", at(0, 0, v=[6.2, 0]), game="rocket"),
    make_message(5, -1, "B", at(0, 0, v=[6.1, 0]), game="rocket"),
    make_message(6, -1, "c", at(0, 0, v=[1]), game="rocket"),
    make_message(7, -1, "c", None),
    make_message(8, -1, "c", {"local": [], "global": {"id": 8, "p": [9, 9], "r": 1}}),
    make_message(9, -1, "a", at(0, "0", {"id": 2})),
    make_message(10, -1, "a", at(0, 0, "not an object")),
    make_message(11, -1, "b", {"local": {"r": [0, 0]}}),
    make_message(12, -2, "a", None),
    make_message(13, -2, "a", '{"local": [{}], "\\u0067lobal": {}}'),
    make_message(14, -3, "a", at(1, 1)),
    make_message(15, -3, "b", at(2, 2, {"id": 3, "extra": [None]})),
    make_message(16, -3, "b", None),
    *(make_message(100 + n, -4, f"crowd {n}", at(n, n)) for n in range(150)),
]


@pytest.mark.parametrize(
    "name",
    ["parse_telemetry", "latest_client_state", "latest_shared_state", "target_hits"],
)
def test_relay_job_matches_reference_sql_on_edge_cases(spark, tmp_path, name):
    data_dir = land(tmp_path, relay_messages=EDGE_CASE_MESSAGES * 2)
    expected = run_sql(getattr(events_sql, name.upper()), data_dir)
    assert len(expected)
    assert_same_rows(getattr(events, name)(spark, data_dir), expected)


def parse_valid_body(row):
    try:
        body = json.loads(row["body"])
        return (
            body
            if row["kind"] == "text" and isinstance(body["local"][0], dict)
            else None
        )
    except (TypeError, ValueError, LookupError):
        return None


def test_corrupted_telemetry_parsing_matches_stdlib(spark, tmp_path):
    def get_heading(body):
        value = body and body["local"][0].get("rt")
        return float(value) if type(value) in (int, float) else None

    valid_json = '{"local":[{"v":[0,-2.5],"r":[30,4],"rt":10.05,"thrustOn":1}]}'
    bodies = generate_corrupted_texts(valid_json, [*'0-+.e ,"]}\n', ""], count=10_000)
    data_dir = land(
        tmp_path,
        relay_messages=[
            make_message(seq, 1, "a", body) for seq, body in enumerate(bodies)
        ],
    )
    parsed_by_seq = {
        row["seq"]: parse_valid_body(row)
        for row in read_landed_rows(data_dir, "relay_messages")
    }
    expected = [
        (seq, body is not None, get_heading(body))
        for seq, body in parsed_by_seq.items()
    ]
    assert_same_rows(
        events.parse_telemetry(spark, data_dir).select("seq", "valid", "heading"),
        expected,
    )


def test_peer_snapshots_include_all_other_connections_in_room(
    spark, small_dir, tmp_path
):
    data_dir = land(
        tmp_path,
        relay_messages=read_landed_rows(small_dir, "relay_messages")
        + EDGE_CASE_MESSAGES,
    )
    client_states = defaultdict(dict)
    shared_states = {}
    expected = {}
    for row in sorted(
        read_landed_rows(data_dir, "relay_messages"), key=lambda row: row["seq"]
    ):
        if body := parse_valid_body(row):
            client_states[row["room_id"]][row["connection"]] = body["local"][0]
            shared_states[row["room_id"]] = (
                {"global": body["global"]}
                if isinstance(body.get("global"), dict)
                else {}
            )
        elif row["kind"] == "close":
            client_states[row["room_id"]].pop(row["connection"], None)
    for room, states in client_states.items():
        for connection in states:
            peers = sorted(set(states) - {connection})
            payload = shared_states[room] | {"local": [states[peer] for peer in peers]}
            expected[room, connection] = (
                len(peers),
                ",".join(peers),
                bool(shared_states[room]),
                payload,
            )

    snapshots = events.peer_snapshots(spark, data_dir).collect()
    assert len(snapshots) == len(expected)
    assert {
        row[:2]: (*row[2:5], json.loads(row.payload)) for row in snapshots
    } == expected
