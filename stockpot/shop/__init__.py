"""A shop's customer analytics project, built from the library's parts.

Every job is a function of a session and the folder that holds the source tables. A job that stores something also
takes an `output_dir`; without one it writes to a new place in the shared folder.
"""
