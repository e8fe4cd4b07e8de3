"""Boosted trees and neural networks: training, tuning, serialization and scoring."""
