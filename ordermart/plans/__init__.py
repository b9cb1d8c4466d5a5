"""Logical plans over the warehouse: staging view, marts, summary views, panels."""
