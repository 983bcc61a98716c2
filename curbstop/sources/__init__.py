"""Readers and writers for billing tables, the device feed, the map layer, CSV reports and scratch tables."""
