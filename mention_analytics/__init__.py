"""Spark jobs for drug mentions in publications and for retail sales reporting.

The package turns delivered article and clinical-trial CSV lines into a per-drug
mention graph, ranks journals by the drugs they cover, and reports revenue from
sales transaction lines.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans and distributes
the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
