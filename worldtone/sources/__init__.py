"""Readers for the job's inputs. Every reader returns a DataFrame with an explicit schema."""
