"""The jobs: each a function of a session and a data folder that returns a
DataFrame, with a DuckDB statement of its result beside it where SQL can
state one."""
