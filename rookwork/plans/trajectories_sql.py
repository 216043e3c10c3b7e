"""DuckDB SQL equivalents of the `plans.trajectories` jobs that do not use random sampling."""

from __future__ import annotations

from rookwork.plans.shared_sql import finite_or_null, is_finite_vector

_MODEL_OUTPUTS = ("loss", "value", "log_prob", "new_log_prob", "mu", "sigma")


def _distinct_steps_query(*agents: str) -> str:
    """Build a query that deduplicates the agents' steps and replaces non-finite model outputs with null."""
    cleaned_columns = ", ".join(
        f"{finite_or_null(name)} AS {name}" for name in _MODEL_OUTPUTS
    )
    agent_filter = f"agent IN {list(agents)}" if agents else "true"
    return f"SELECT DISTINCT ON (run_id, seq) * REPLACE ({cleaned_columns}) FROM agent_steps WHERE {agent_filter}"


def _episode_steps_query(*agents: str) -> str:
    return f"""
        SELECT *, row_number() OVER along AS step, lead(state) OVER along AS next_state,
            CASE WHEN done THEN 0 ELSE lead(value) OVER along END AS next_value,
            bool_or(done) OVER (PARTITION BY run_id, episode) AS finished
        FROM (
            SELECT *, 1 + count(*) FILTER (done) OVER (PARTITION BY run_id ORDER BY seq) - done::INTEGER AS episode
            FROM ({_distinct_steps_query(*agents)}))
        WINDOW along AS (PARTITION BY run_id, episode ORDER BY seq)"""


def _episode_totals_query(*agents: str) -> str:
    return f"""
        SELECT run_id, episode, finished, count(*) AS n_steps, sum(reward) AS total_reward,
            arg_max(reward, seq) AS final_reward, avg(loss) AS mean_loss
        FROM ({_episode_steps_query(*agents)}) GROUP BY ALL"""


def _reward_progress_query(*agents: str) -> str:
    return f"""
        SELECT *, max(trailing_mean) OVER (PARTITION BY run_id ORDER BY episode) AS best_mean FROM (
            SELECT run_id, episode, sum(n_steps) OVER along::BIGINT AS frame, total_reward AS score,
                avg(total_reward) OVER (along ROWS 99 PRECEDING) AS trailing_mean
            FROM ({_episode_totals_query(*agents)}) WHERE finished WINDOW along AS (PARTITION BY run_id ORDER BY episode))"""


def _discounted_sum(value: str, discount: float) -> str:
    """Build an expression for the discounted sum of `value`, accumulated from the episode's end to the current step."""
    remaining_values = (
        f"list({value}) OVER (PARTITION BY run_id, episode ORDER BY seq DESC)"
    )
    return f"list_reduce({remaining_values}, lambda later, own: own + {discount!r}::DOUBLE * later)"


def _smooth_l1(error: str) -> str:
    return (
        f"CASE WHEN abs({error}) < 1 THEN ({error}) ^ 2 / 2 ELSE abs({error}) - 0.5 END"
    )


def _clipped_losses(advantage: str, low: float, high: float) -> str:
    clipped_ratio = f"CASE WHEN ratio < {low} THEN {low} WHEN ratio > {high} THEN {high} ELSE ratio END"
    return f"""avg(-least(ratio * {advantage}, {clipped_ratio} * {advantage})) AS policy_loss,
        avg({_smooth_l1("delta")}) AS value_loss, policy_loss + value_loss AS loss"""


def _atoms_query(logits: str) -> str:
    """Build a query that explodes the logits into one row per step, action (`choice`) and atom."""
    return f"""
        SELECT *, -10 + 0.4::DOUBLE * atom AS z,
            shifted - ln(fsum(exp(shifted)) OVER (PARTITION BY run_id, seq, choice)) AS log_p
        FROM (
            SELECT *, n // 51 AS choice, n % 51 AS atom,
                logit - max(logit) OVER (PARTITION BY run_id, seq, n // 51) AS shifted
            FROM (
                SELECT run_id, seq, action, reward, done, unnest({logits})::DOUBLE AS logit,
                    generate_subscripts({logits}, 1) - 1 AS n
                FROM ({_distinct_steps_query("c51")}) WHERE {is_finite_vector(logits, 102)}))"""


_LOG_DENSITY = "CASE WHEN sigma > 0 THEN -0.5 * ((action - mu) / sigma) ^ 2 - ln(sigma * sqrt(2 * pi())) END"

BUILD_TRANSITIONS = f"""
    SELECT run_id, seq, episode, step, ceil(step / 10)::BIGINT AS rollout, state, action, reward, next_state,
        1 - done::INTEGER AS continue_mask
    FROM ({_episode_steps_query()})"""

EPISODE_SUMMARY = _episode_totals_query()

WRITE_METRIC_LOG = f"""
    SELECT run_id, unnest(['episode_reward', 'episode_loss']) AS tag, episode - 1 AS step,
        unnest([final_reward, mean_loss]) AS value
    FROM ({_episode_totals_query("mol_ac", "mol_ppo")}) WHERE finished AND episode > 1 AND mean_loss IS NOT NULL"""

BLOCK_MEAN_SCORES = f"""
    SELECT run_id, ceil(episode / 20)::BIGINT AS block, count(*)::INTEGER AS n_episodes, avg(total_reward) AS mean_score
    FROM ({_episode_totals_query()}) WHERE finished GROUP BY ALL"""

TRAILING_MEAN_REWARD = _reward_progress_query()

SOLVED_AT = f"""
    SELECT run_id, count(*) AS n_episodes, max(trailing_mean) AS best_mean,
        min(episode) FILTER (trailing_mean >= 199.5) AS solved_episode,
        min(frame) FILTER (trailing_mean >= 199.5) AS solved_frame
    FROM ({_reward_progress_query("dqn", "c51")}) GROUP BY run_id"""

REWARD_MONITOR_STREAM = f"""
    SELECT run_id, count(*) AS n_episodes, arg_max(trailing_mean, episode) AS trailing_mean,
        max(best_mean) AS best_mean, max(best_mean) >= 199.5 AS solved
    FROM ({_reward_progress_query()}) GROUP BY run_id"""

REPLAY_BUFFER = f"""
    SELECT run_id, agent, seq, row_number() OVER (PARTITION BY run_id, agent ORDER BY seq)::INTEGER AS slot,
        state, action, reward, done
    FROM (
        FROM ({_distinct_steps_query("dqn", "c51")})
        QUALIFY row_number() OVER (PARTITION BY run_id, agent ORDER BY seq DESC) <= if(agent = 'dqn', 2000, 10000))"""

_RETURNS = f"""
    SELECT *, CASE WHEN count(*) OVER whole = 1 THEN g WHEN min(g) OVER whole < max(g) OVER whole
        THEN (g - avg(g) OVER whole) / stddev_samp(g) OVER whole END AS standardized
    FROM (SELECT *, {_discounted_sum("reward", 0.99)} AS g FROM ({{steps}}))
    WINDOW whole AS (PARTITION BY run_id, episode)"""

DISCOUNTED_RETURNS = f"""
    SELECT run_id, seq, episode, g AS discounted_return, standardized FROM ({_RETURNS.format(steps=_episode_steps_query())})"""

POLICY_GRADIENT_LOSS = f"""
    SELECT run_id, episode, count(*) AS n_steps, -sum(standardized * log_prob) AS policy_loss,
        avg({_smooth_l1("standardized - value")}) AS value_loss
    FROM ({_RETURNS.format(steps=_episode_steps_query("mol_ac"))}) WHERE finished GROUP BY ALL"""

_ADVANTAGES = f"""
    SELECT *, {_discounted_sum("coalesce(delta, 0)", 0.9025)} AS advantage, exp(new_log_prob - log_prob) AS ratio FROM (
        SELECT *, reward + 0.95 * next_value AS td_target, td_target - value AS delta
        FROM ({_episode_steps_query("mol_ppo")}) WHERE finished)"""

GAE_ADVANTAGES = (
    f"SELECT run_id, seq, episode, td_target, delta, advantage FROM ({_ADVANTAGES})"
)

PPO_CLIPPED_LOSS = f"""
    SELECT run_id, episode, count(*) AS n_steps, {_clipped_losses("advantage", 0.9, 1.1)}
    FROM ({_ADVANTAGES}) GROUP BY run_id, episode"""

GAUSSIAN_LOG_PROB = f"""
    SELECT run_id, seq, {_LOG_DENSITY} AS log_density, exp(log_density - log_prob) AS ratio
    FROM ({_distinct_steps_query("pendulum")})"""

ACTOR_CRITIC_ROLLOUT_LOSS = f"""
    SELECT run_id, episode, rollout, count(*)::INTEGER AS n_steps, {_clipped_losses("delta", 0.8, 1.2)} FROM (
        SELECT *, ceil(step / 10)::BIGINT AS rollout, reward / 1000 + 0.98 * next_value - value AS delta,
            exp({_LOG_DENSITY} - log_prob) AS ratio
        FROM ({_episode_steps_query("pendulum")}) WHERE finished)
    GROUP BY run_id, episode, rollout"""

Q_LEARNING_LOSS = f"""
    SELECT *, avg(step_loss) OVER (PARTITION BY run_id) AS run_loss FROM (
        SELECT run_id, seq, CASE WHEN done THEN reward ELSE reward + 0.99 * list_max(next_q)::DOUBLE END AS target,
            q[action::INTEGER + 1]::DOUBLE AS q_taken, 0.5 * (q_taken - target) ^ 2 AS step_loss
        FROM ({_distinct_steps_query("dqn")}) WHERE action IN (0, 1) AND {is_finite_vector("q", 2)} AND {is_finite_vector("next_q", 2)})"""

_ACTION_VALUES = """
    SELECT run_id, seq, sum(exp(log_p) * z ORDER BY atom) FILTER (choice = 0) AS q_0,
        sum(exp(log_p) * z ORDER BY atom) FILTER (choice = 1) AS q_1, (q_1 > q_0)::INTEGER AS best_action
    FROM atoms GROUP BY run_id, seq"""

EXPECTED_Q = f"WITH atoms AS ({_atoms_query('logits')}) {_ACTION_VALUES}"

# Distribute each shifted atom's mass over the support with a triangular kernel that reaches 0 one grid step away.
PROJECT_DISTRIBUTION = f"""
    WITH atoms AS ({_atoms_query("next_logits")}), moved AS (
        SELECT run_id, seq, exp(log_p) AS p, least(10, greatest(-10, reward + if(done, 0, 0.99 * z))) AS landing,
            unnest(range(51))::INTEGER AS receiver
        FROM atoms JOIN ({_ACTION_VALUES}) USING (run_id, seq) WHERE choice = best_action
    )
    SELECT run_id, seq, receiver AS atom,
        round(sum(p * greatest(0, 1 - abs((landing + 10) / 0.4 - receiver))), 9) AS mass
    FROM moved GROUP BY ALL"""

DISTRIBUTION_LOSS = f"""
    SELECT run_id, count(DISTINCT seq) AS n_steps, -sum(mass * log_p) / n_steps AS mean_loss
    FROM ({_atoms_query("logits")}) JOIN ({PROJECT_DISTRIBUTION}) USING (run_id, seq, atom)
    WHERE choice = action GROUP BY run_id"""
