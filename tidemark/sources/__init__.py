"""Inputs: stored tables, raw click lines, text folders, a per-task source and a replay stream source."""
