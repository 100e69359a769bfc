"""Jobs: each takes a session and the folder holding the raw tables.

A job binds the raw tables it needs, composes operators into one plan and
returns the resulting DataFrame (jobs that write layer tables or keep state
do their writes and return a DataFrame over what they wrote).
"""
