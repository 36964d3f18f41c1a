"""reachwise: campaign audience selection and measurement on Spark.

Composable DataFrame operators for eligibility waterfalls, spend baselines,
score-driven tiers, spend targets, exact reproducible experiment splits,
test seeds, onboarding milestones, engagement reports, audits and exports.
"""

__version__ = "0.1.0"
