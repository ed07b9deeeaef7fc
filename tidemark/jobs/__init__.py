"""End-to-end runs: each reads raw tables, writes Silver or Gold tables and returns a result."""
