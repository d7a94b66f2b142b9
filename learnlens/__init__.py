"""learnlens: learning-telemetry analytics on Spark DataFrames.

Raw app, player and authoring events become sessions, usage cubes, period
facts, learner and device state, catalogue graph metrics, text vectors and
recommendations. Every job is a lazy DataFrame plan; Spark plans and runs it.
"""

__version__ = "0.1.0"
