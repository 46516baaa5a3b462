"""Reusable DataFrame operators: snapshot dedupe, newest rows per key,
ordered sequences per key, as-of lookups, top-k and graph components."""
