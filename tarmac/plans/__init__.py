"""Composed plans: the stage chain, warehouse tables, refreshes, backfills, merges."""
