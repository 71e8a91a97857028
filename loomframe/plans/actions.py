"""Action values from logged transitions: repeated Bellman averaging over an event log.

Each user's events in time order form transitions: from the current event type (state),
taking the next event type (action) yields that event's value (reward) and lands in that
type (next state); a user's last event ends the episode. Q(s, a) is the mean over logged
transitions of reward + gamma * max Q(next state), the reward alone at episode ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.operators.ordering import grouped_rank
from loomframe.sources import read_table


def logged_transitions(events: DataFrame) -> DataFrame:
    """(state, action, reward, next_state, terminal) per consecutive event pair of a user.

    Positions come from a sort (no per-user window), so one very active user is spread over
    many tasks; consecutive events meet in an equi-join on (user, position)."""
    ranked = grouped_rank(events.select("user_id", "ts", "event_id", "event_type", "value"), ["user_id"], ["ts", "event_id"], "pos")
    cur = ranked.select("user_id", "pos", F.col("event_type").alias("state"))
    nxt = ranked.select("user_id", (F.col("pos") - 1).alias("pos"), F.col("event_type").alias("action"),
                        F.col("value").alias("reward"))
    after = ranked.select("user_id", (F.col("pos") - 2).alias("pos"), F.lit(False).alias("_more"))
    t = cur.join(nxt, ["user_id", "pos"]).join(after, ["user_id", "pos"], "left")
    return t.select("state", "action", "reward", F.col("action").alias("next_state"),
                    F.col("_more").isNull().alias("terminal"))


def action_values(transitions: DataFrame, gamma: float = 0.9, rounds: int = 50) -> DataFrame:
    """Q by repeated averaging over the logged transitions.

    The log is first reduced to (state, action, next_state, terminal) counts and reward sums,
    a table of at most |states| x |actions| x 2 rows; the rounds then run on that model-sized
    summary. Returns state, action, q, transitions and greedy (the best action of the state).
    """
    spark = transitions.sparkSession
    summary = (transitions.groupBy("state", "action", "next_state", "terminal")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("reward").alias("r")).collect())
    pairs = {}
    for row in summary:
        pairs.setdefault((row["state"], row["action"]), []).append(row)
    q = {k: 0.0 for k in pairs}
    for _ in range(rounds):
        best = {}
        for (s, a), v in q.items():
            best[s] = max(best.get(s, float("-inf")), v)
        new = {}
        for key, rows in pairs.items():
            total = sum(r["n"] for r in rows)
            acc = 0.0
            for r in rows:
                future = 0.0 if r["terminal"] else gamma * best.get(r["next_state"], 0.0) * r["n"]
                acc += (r["r"] or 0.0) + future
            new[key] = acc / total
        q = new
    counts = {k: sum(r["n"] for r in rows) for k, rows in pairs.items()}
    greedy = {}
    for (s, a), v in sorted(q.items()):
        if s not in greedy or v > q[(s, greedy[s])]:
            greedy[s] = a
    rows = [(s, a, v, counts[(s, a)], greedy[s] == a) for (s, a), v in sorted(q.items())]
    return spark.createDataFrame(rows, "state string, action string, q double, transitions bigint, greedy boolean")


def logged_action_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action values and the greedy policy from the event log (gamma 0.9, 50 rounds)."""
    events = read_table(spark, data_dir, "events").where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    return action_values(logged_transitions(events))
