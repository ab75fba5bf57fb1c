"""Input tables, stored models, run folders and the tables that jobs persist between runs."""
