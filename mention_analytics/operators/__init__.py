"""DataFrame operators: ingest, mention matching, journal ranking, sales reporting."""
