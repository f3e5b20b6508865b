"""eventide: engagement analytics and marketing audiences on Spark.

Raw JSON activity events land as NDJSON objects; the loader keeps one raw row
per event id; the model cleans and scores events, builds user, repository and
event-type dimensions with a daily engagement fact, selects high-intent and
newly engaged users while honouring a suppression list, and checks the
results. Everything is expressed with DataFrame and Structured Streaming
operations.
"""

from eventide.config import DEFAULT_AS_OF, DEFAULT_RULES, Params, Rule

__all__ = ["DEFAULT_AS_OF", "DEFAULT_RULES", "Params", "Rule"]
