"""Readers that turn raw tables and files into typed DataFrames."""
