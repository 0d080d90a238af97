"""Continuous intake of arriving sales shards."""

from spokewise.streaming.intake import start_shard_intake

__all__ = ["start_shard_intake"]
