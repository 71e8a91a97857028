"""Weekly exercise plans from person facts by fixed forward rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.operators.rules import Rule, apply_rules
from loomframe.sources import read_table

# Facts: age in years, resting pulse, free minutes a day, what the person wants, and whether joints hurt.
PLAN_RULES = [
    Rule("gentle-start", ranges={"resting_pulse": (80, None, True, False)},
         outcome={"plan": "brisk walks on flat ground", "sessions_a_week": "5", "minutes": "20"}),
    Rule("pool-days", equals={"sore_joints": "yes"},
         outcome={"plan": "swimming or aqua jogging", "sessions_a_week": "2", "minutes": "40"}),
    Rule("balance-training", ranges={"age": (60, None, True, False)},
         outcome={"plan": "balance and stretching at home", "sessions_a_week": "7", "minutes": "10"}),
    Rule("hill-runs", ranges={"resting_pulse": (None, 60, False, False), "age": (16, 60, True, False)},
         equals={"fitness_goal": "general fitness", "sore_joints": "no"},
         outcome={"plan": "running with climbs", "sessions_a_week": "3", "minutes": "50"}),
    Rule("short-circuits", ranges={"free_minutes": (None, 20, False, True)}, equals={"fitness_goal": "muscle gain"},
         outcome={"plan": "body-weight circuits", "sessions_a_week": "4", "minutes": "15"}),
]


def recommend(facts: DataFrame, key: str = "person_id") -> DataFrame:
    """Every plan whose rule matches a person's facts (age, resting_pulse, free_minutes, fitness_goal, sore_joints).

    A missing fact matches no rule that asks for it."""
    return apply_rules(facts.withColumn("sore_joints", F.when(F.col("sore_joints"), "yes").when(~F.col("sore_joints"), "no")), key, PLAN_RULES)


def fitness_rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise plans for everybody who told the adviser something, one row per matching rule."""
    return recommend(read_table(spark, data_dir, "person_facts")).select("person_id", "rule", "plan", "sessions_a_week", "minutes")


FITNESS_RULE_RECOMMENDATIONS_SQL = """
SELECT person_id, 'gentle-start' AS rule, 'brisk walks on flat ground' AS plan, '5' AS sessions_a_week, '20' AS minutes
FROM person_facts WHERE resting_pulse >= 80
UNION ALL SELECT person_id, 'pool-days', 'swimming or aqua jogging', '2', '40' FROM person_facts WHERE sore_joints
UNION ALL SELECT person_id, 'balance-training', 'balance and stretching at home', '7', '10' FROM person_facts WHERE age >= 60
UNION ALL SELECT person_id, 'hill-runs', 'running with climbs', '3', '50' FROM person_facts
WHERE resting_pulse < 60 AND age >= 16 AND age < 60 AND fitness_goal = 'general fitness' AND NOT sore_joints
UNION ALL SELECT person_id, 'short-circuits', 'body-weight circuits', '4', '15' FROM person_facts WHERE free_minutes <= 20 AND fitness_goal = 'muscle gain'
"""
