"""Readers: stored tables, snapshot CSV trees and stored result pages."""
