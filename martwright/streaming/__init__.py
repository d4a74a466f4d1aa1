"""Keeping marts current as source files arrive: incremental merges and streams."""

from martwright.streaming.incremental import MartStore, merge_orders_batch
from martwright.streaming.lines import BlockStore, merge_lineitems_batch
from martwright.streaming.stream import merge_files, start_mart_stream

__all__ = ["BlockStore", "MartStore", "merge_files", "merge_lineitems_batch", "merge_orders_batch", "start_mart_stream"]
