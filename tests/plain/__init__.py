"""Plain Python reference implementations of the jobs. They favor clarity over speed and share no library code."""
