"""Cleaning recipes and the jobs built on them: ETL, checks, profiles, loads, merges, business questions."""
