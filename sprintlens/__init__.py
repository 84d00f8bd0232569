"""sprintlens: Spark jobs for work-tracking exports and their free-text surveys.

Two families of jobs live here:

* effort analytics: type and validate work-item exports, spread booked or
  allocated hours over calendar days, and report load and time-weighted KPIs
  per category, sprint, solution or engagement;
* text classification: compose, normalise, stem and vectorise the follow-up
  survey answers, rebalance the classes and train and score a random forest.

Every job is a plain function from DataFrames (or a folder of tables) to a
DataFrame, built on Spark SQL and MLlib so that Catalyst plans the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
