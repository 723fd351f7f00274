"""Data marts and worklists for analysts, case managers and the billing office."""
