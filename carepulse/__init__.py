"""carepulse: Spark jobs for a daily health social-media text workload.

Raw feed pages become flat daily tables; tweet text is split into sentences and
tokens, tagged with lexicon or word-vector entity models, scored for sentiment,
aggregated into daily reports and published per day.  Every operator is a
``DataFrame -> DataFrame`` function or a ``Column`` helper, so it composes with
ordinary PySpark code and runs unchanged on a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
