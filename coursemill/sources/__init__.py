"""Data sources and sinks: explicit schemas, tables, file trees and published output."""
