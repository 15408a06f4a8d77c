"""The data mart: its dimensions and facts, the full load and the jobs that keep them up to date."""
