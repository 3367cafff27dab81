"""effortlens: effort reporting over issue-tracker exports, built on Spark DataFrames.

The package credits effort recorded on issues to people through declarative rules, places
people in departments and teams, and rolls the result up per release, project and
application into development, test, other and overall totals.
"""

__version__ = "0.1.0"
