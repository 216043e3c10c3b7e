"""Test jobs on small synthetic inputs against results calculated by hand from the job definitions."""

import json
import math

import pytest

from rookwork.plans import (
    chess,
    evaluation,
    events,
    molecules,
    preparation,
    students,
    trajectories,
)
from tests.support import assert_same_rows, file_lines, land

NAN = math.nan
NORMAL_LOG_PDF_AT_MEAN = -math.log(2 * math.pi) / 2


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a job on them."""
    return lambda job, **tables: job(spark, land(tmp_path / job.__name__, **tables))


def steps(agent, *rows):
    """Build step records for one run at seq 10, 20, ..., plus a duplicate of the first record."""
    defaults = {
        "run_id": 1,
        "agent": agent,
        "action": 0.0,
        "reward": 0.0,
        "done": False,
    }
    records = [
        defaults | {"seq": 10 * index} | row for index, row in enumerate(rows, start=1)
    ]
    return records + records[:1]


def make_message(
    seq, position, velocity=(0, 0), target=None, room=1, game="race", connection="a"
):
    body = json.dumps({"local": [{"r": position, "v": velocity}], "global": target})
    return (seq, room, game, connection, "text", body)


def test_hit_requires_position_strictly_inside_latest_prior_target(run):
    messages = [
        make_message(1, [424, 432]),
        *[make_message(2, [403, 404], [3, 4])] * 2,
        make_message(3, [0, 0], target={"id": 7, "p": [0, 0], "r": 10}),
        make_message(4, [400, 400]),
        make_message(5, [0, 9], [1]),
        make_message(6, [0, 1], target={"id": 8, "p": [0, 0]}),
        make_message(7, [0, 0]),
        make_message(8, [400, 400], [800 / 130, 0], room=2, game="rocket"),
        make_message(9, [400, 400], [0, 6], room=2, game="rocket"),
    ]
    hits = [
        (2, 1, "a", 0, 5.0, 5.0),
        (5, 1, "a", 7, 9.0, None),
        (6, 1, "a", 7, 1.0, 0.0),
        (9, 2, "a", 0, 0.0, 6.0),
    ]
    assert_same_rows(run(events.target_hits, relay_messages=messages), hits)


def test_roster_retains_target_from_closed_connection(run):
    messages = [
        make_message(1, [1, 1], target={"id": 7}, connection="gone"),
        (2, 1, "race", "gone", "close", None),
        make_message(3, [3, 3], connection="b"),
        *[make_message(4, [4, 4], connection="b")] * 2,
        make_message(5, [5, 5], connection="B"),
        (6, 1, "race", "b", "text", '{"local": ['),
        (7, 2, "race", "x", "text", None),
    ]
    rosters = {
        row[:4]: json.loads(row.payload)
        for row in run(events.room_rosters, relay_messages=messages).collect()
    }
    states = [{"r": [5, 5], "v": [0, 0]}, {"r": [4, 4], "v": [0, 0]}]
    assert rosters == {
        (1, 2, "B,b", True): {"global": {"id": 7}, "local": states},
        (2, 0, "", False): {"local": []},
    }


def test_transitions_and_summaries_respect_episode_boundaries(run):
    log = steps(
        "dqn",
        {"state": [1.0], "reward": 2.0, "loss": 4.0},
        {"state": [2.0], "reward": 3.0, "loss": NAN, "done": True},
        *({"state": [float(n)], "reward": 1.0} for n in range(3, 14)),
    )
    transitions = (
        run(trajectories.build_transitions, agent_steps=log)
        .where("seq IN (10, 20, 120, 130)")
        .drop("run_id")
    )
    assert_same_rows(
        transitions,
        [
            (10, 1, 1, 1, [1.0], 0.0, 2.0, [2.0], 1),
            (20, 1, 2, 1, [2.0], 0.0, 3.0, None, 0),
            (120, 2, 10, 1, [12.0], 0.0, 1.0, [13.0], 1),
            (130, 2, 11, 2, [13.0], 0.0, 1.0, None, 1),
        ],
    )
    summaries = [(1, 1, True, 2, 5.0, 3.0, 4.0), (1, 2, False, 11, 11.0, 1.0, None)]
    assert_same_rows(run(trajectories.episode_summary, agent_steps=log), summaries)


def test_new_block_starts_after_twenty_completed_episodes(run):
    log = steps(
        "dqn",
        *({"reward": float(n), "done": True} for n in range(1, 22)),
        {"reward": 99.0},
    )
    assert_same_rows(
        run(trajectories.block_mean_scores, agent_steps=log),
        [(1, 1, 20, 10.5), (1, 2, 1, 21.0)],
    )


def test_full_replay_buffer_evicts_oldest_steps(run):
    log = (
        steps("dqn", *[{}] * 6000) * 2
        + steps("c51", {"run_id": 2})
        + steps("pendulum", {"run_id": 3})
    )
    buffer_df = run(trajectories.replay_buffer, agent_steps=log).select(
        "agent", "seq", "slot"
    )
    assert_same_rows(
        buffer_df,
        [
            ("c51", 10, 1),
            *(("dqn", 40_000 + 10 * slot, slot) for slot in range(1, 2001)),
        ],
    )


def test_epsilon_decay_counts_steps_from_all_agents_in_run(run):
    log = steps(
        "dqn",
        {"agent": "pendulum", "done": True},
        {"q": [1.0, 1.0]},
        {"agent": "c51", "q": [0.0, 1.0]},
    )
    actions_df = run(trajectories.epsilon_greedy, agent_steps=log).select(
        "seq", "epsilon", "greedy_action"
    )
    assert_same_rows(actions_df, [(20, 1 / 1.2, 0), (30, 0.749925, 1)])


PPO_LOG = steps(
    "mol_ppo",
    {"reward": 1.0, "value": 0.9, "log_prob": 0.0, "new_log_prob": math.log(2)},
    {
        "reward": 1.5,
        "value": 2.0,
        "log_prob": 0.0,
        "new_log_prob": math.log(0.5),
        "done": True,
    },
    {"reward": 1.0, "value": 0.0},
    {"reward": 3.0, "value": NAN, "done": True},
    {"reward": 9.0, "value": 0.0},
)


def test_gae_treats_null_td_residual_as_zero(run):
    expected = [
        (10, 1, 2.9, 2.0, 1.54875),
        (20, 1, 1.5, -0.5, -0.5),
        (30, 2, None, None, 0.0),
        (40, 2, 3.0, None, 0.0),
    ]
    assert_same_rows(
        run(trajectories.gae_advantages, agent_steps=PPO_LOG).drop("run_id"), expected
    )


def test_ppo_loss_clips_ratio_at_both_bounds(run):
    # The policy terms are -1.1 * 1.54875 and 0.9 * 0.5, and the value terms are 1.5 and 0.125.
    expected = [(1, 1, 2, -0.6268125, 0.8125, 0.1856875), (1, 2, 2, None, None, None)]
    assert_same_rows(run(trajectories.ppo_clipped_loss, agent_steps=PPO_LOG), expected)


def test_policy_gradient_loss_uses_standardised_returns(run):
    log = steps(
        "mol_ac",
        # The returns are 3, 2 and 1, which standardise to 1, 0 and -1.
        {"reward": 1.02, "log_prob": -1.0, "value": 0.5},
        {"reward": 1.01, "log_prob": -2.0, "value": NAN},
        {"reward": 1.0, "log_prob": -4.0, "value": 2.0, "done": True},
        {"reward": 5.0, "log_prob": -2.0, "value": 4.0, "done": True},
        {"log_prob": -1.0, "value": 1.0},
        {"log_prob": -1.0, "value": 1.0, "done": True},
    )
    expected = [(1, 1, 3, -3.0, 1.3125), (1, 2, 1, 10.0, 0.5), (1, 3, 2, None, None)]
    assert_same_rows(run(trajectories.policy_gradient_loss, agent_steps=log), expected)


def test_gaussian_probability_ratios_and_rollout_loss(run):
    log = steps(
        "pendulum",
        {
            "reward": 1000.0,
            "value": 0.48,
            "mu": 0.0,
            "sigma": 1.0,
            "log_prob": NORMAL_LOG_PDF_AT_MEAN - math.log(3),
        },
        {
            "reward": 500.0,
            "value": 1.0,
            "action": 3.0,
            "mu": 1.0,
            "sigma": 1.0,
            "log_prob": NORMAL_LOG_PDF_AT_MEAN - 2,
        },
        {"value": 0.0, "mu": 0.0, "sigma": 0.0, "log_prob": 0.0, "done": True},
    )
    log_probs = [
        (1, 10, NORMAL_LOG_PDF_AT_MEAN, 3.0),
        (1, 20, NORMAL_LOG_PDF_AT_MEAN - 2, 1.0),
        (1, 30, None, None),
    ]
    assert_same_rows(run(trajectories.gaussian_log_prob, agent_steps=log), log_probs)
    # The TD residuals are 1.5, -0.5 and 0, so the policy terms are -1.2 * 1.5 and 0.5.
    assert_same_rows(
        run(trajectories.actor_critic_rollout_loss, agent_steps=log),
        [(1, 1, 1, 3, -0.65, 0.375, -0.275)],
    )


def test_q_target_equals_reward_at_terminal_step(run):
    log = steps(
        "dqn",
        {"reward": 1.0, "action": 1.0, "q": [0.0, 98.0], "next_q": [100.0, 5.0]},
        {"reward": 1.0, "q": [5.0, 0.0], "next_q": [100.0, 5.0], "done": True},
        {"action": 0.5, "q": [1.0, 1.0], "next_q": [1.0, 1.0]},
        {"q": [1.0, NAN], "next_q": [1.0, 1.0]},
    )
    expected = [(1, 10, 100.0, 98.0, 2.0, 5.0), (1, 20, 1.0, 5.0, 8.0, 5.0)]
    assert_same_rows(run(trajectories.q_learning_loss, agent_steps=log), expected)


def test_distribution_loss_computes_stable_cross_entropy_for_large_logits(run):
    uniform = [0.0] * 51
    peaked_at_zero = [0.0] * 25 + [800.0] + [0.0] * 25
    log = steps(
        "c51",
        {"logits": uniform + peaked_at_zero, "next_logits": uniform * 2},
        # A terminal reward of 0.1 puts a quarter of the mass on the atom at 0.4, whose log probability is -800.
        {
            "action": 1.0,
            "reward": 0.1,
            "done": True,
            "logits": uniform + peaked_at_zero,
            "next_logits": uniform * 2,
        },
        {"logits": uniform, "next_logits": uniform * 2},
    )
    assert_same_rows(
        run(trajectories.distribution_loss, agent_steps=log),
        [(1, 2, (math.log(51) + 200) / 2)],
    )


def test_regression_metrics(run):
    lines = file_lines(
        "forecasts", ["1,1", "3,1", " 1 , 3", "3,3", "3,NaN"], ["0,0.00001", "0,0"]
    )
    expected = [
        (1, 4, 2.0, math.sqrt(2), -1.0, 0.5),
        (2, 2, 5e-11, math.sqrt(5e-11), None, 0.5),
    ]
    assert_same_rows(run(evaluation.regression_metrics, file_lines=lines), expected)


def test_learning_curve_weights_metrics_by_batch_size(run):
    lines = [
        "1,train,3,1,0.5",
        "1,train,1,5,0.9",
        "4,dev,2,1,1",
        "5,dev,2,3,0",
        "0,dev,2,1,1",
        "5,Dev,2,1,1",
    ]
    expected = [
        (1, "train", 2, 4, 2.0, 0.6, True),
        (4, "dev", 1, 2, 1.0, 1.0, False),
        (5, "dev", 1, 2, 3.0, 0.0, True),
    ]
    assert_same_rows(
        run(evaluation.learning_curve, file_lines=file_lines("batches", lines)).drop(
            "file_id"
        ),
        expected,
    )


def test_elite_selection_breaks_ties_by_earliest_trial(run):
    lines = file_lines("trials", ["1,9"] * 5 + ["3,2"] * 5 + ["100,2", "x"], ["4,7"])
    expected = [(1, 11, 10, 2.0, 2.0, 1.0), (2, 1, 1, 7.0, 4.0, 0.0)]
    assert_same_rows(run(evaluation.elite_stats, file_lines=lines), expected)


def test_class_balance_counts_null_label_as_separate_class(run):
    accounts = [
        {"account_id": n, "defaulted": label} for n, label in enumerate([0, 0, 1, None])
    ]
    expected = [(0, 2, 50.0), (1, 1, 25.0), (None, 1, 25.0)]
    assert_same_rows(run(preparation.class_balance, credit_accounts=accounts), expected)


def test_candidate_horizon_rewards_and_penalized_scores(run):
    properties = [
        {
            "step": 40,
            "quality": 0.5,
            "atoms": [],
            "logp": 3.0,
            "sa": 1.0,
            "ring_sizes": [6, None],
        },
        {
            "step": 38,
            "quality": 1.0,
            "atoms": ["C"],
            "logp": 3.0,
            "sa": 1.0,
            "ring_sizes": [5, 7],
        },
        {"step": 39, "quality": 1.0, "logp": NAN, "sa": 1.0},
    ]
    candidates = [
        row | {"decision_id": 1, "candidate_no": n} for n, row in enumerate(properties)
    ] * 2
    rewards_df = run(molecules.horizon_reward, molecule_candidates=candidates)
    assert_same_rows(rewards_df, [(1, 0, 0, 0.5), (1, 1, 2, 0.81), (1, 2, 1, 0.0)])
    scores_df = run(molecules.penalized_score, molecule_candidates=candidates)
    assert_same_rows(scores_df, [(1, 0, 6, 2.0), (1, 1, 7, 1.0), (1, 2, 0, None)])


def test_credit_sheets_are_scaled_across_files_excluding_header_rows(run):
    def make_line(credit_limit, label):
        return f"1,2,{credit_limit}," + "7," * 11 + label

    sheets = [
        make_line(999, "1"),
        "header",
        make_line(10, "0"),
        make_line(" 15", "2"),
        "1,2",
    ], ["", "", make_line(30, "1"), make_line("x", "1")]
    prepared_df = run(
        preparation.prepare_credit_sheets, file_lines=file_lines("sheets", *sheets)
    )
    expected = [(0.0, None, 0), (0.25, None, None), (1.0, None, 1), (None, None, 1)]
    assert_same_rows(prepared_df.select("credit_limit", "age", "defaulted"), expected)


def test_tournament_load_status_requires_exact_url_match(run):
    archives = [
        (1, "open", ""),
        (2, "open", ""),
        (3, "Open", ""),
        (4, "open/", ""),
        (5, None, ""),
    ]
    status_df = run(
        chess.tournaments_already_loaded,
        pgn_files=archives,
        games=[{"url_id": "open"}] * 3,
    )
    assert_same_rows(
        status_df, [("open", 2, True), ("Open", 1, False), ("open/", 1, False)]
    )


STUDENTS = [
    '{"Name": "Al", "Major": "Art", "GPA": "3.5", "Gender": "Male", "Age": "21"}',
    '{"Name": "Bo", "Major": "art", "Gender": "male", "Age": 22}',
    '{"Name": "Cy", "Major": "Art", "Gender": "male", "Age": 25}',
    '{"Name": "Di", "Age": 20.5}',
    '{"Name": "cut", "Age": 1',
]
EXAMS = [
    '{"Exam 1": [{"Name": "Al", "Score": 90}, {"Name": "Al", "Score": 90}, {"Name": "Bo", "Score": 60}]}',
    '{"Exam 2": [{"Name": "Al", "Score": 90}, {"Name": "Bo", "Score": 70}, {"Name": "Cy"}], "Exam 3": []}',
]
EXPECTED_STUDENT_REPORTS = {
    students.distinct_majors: [("Art",), ("art",), (None,)],
    students.male_students: [(1, 1, "Al", "Art", 3.5, "Male", 21)],
    students.mean_age_by_gender: [(1, None), (2, 21.0), (3, 23.5)],
    students.students_under_22: [("Al",)],
    students.mean_score_by_exam: [(1, "Exam 1", 75.0), (2, "Exam 2", 80.0)],
    students.extreme_exam_scores: [
        ("Exam 1", "Al", 90),
        ("Exam 1", "Bo", 60),
        ("Exam 2", "Al", 90),
    ],
    students.exam_scores_sorted: [
        (1, "Exam 1", "Al", 90),
        (2, "Exam 1", "Bo", 60),
        (3, "Exam 2", "Al", 90),
        (4, "Exam 2", "Bo", 70),
        (5, "Exam 2", "Cy", None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_STUDENT_REPORTS, ids=lambda job: job.__name__)
def test_student_reports(run, job):
    lines = file_lines("students", STUDENTS) + file_lines("exams", EXAMS, first_id=2)
    assert_same_rows(run(job, file_lines=lines), EXPECTED_STUDENT_REPORTS[job])
