"""The batch preparation jobs.

Each takes a session and its input locations, publishes any datasets under ``output``, and
returns its main result as a DataFrame.
"""
