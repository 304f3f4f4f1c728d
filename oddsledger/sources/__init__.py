"""Readers and writers for source tables, monthly partitions, release trees and merged tables."""
