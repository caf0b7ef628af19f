"""Batch jobs that write data: pay runs, backfills, master data snapshots, loads and exports."""
