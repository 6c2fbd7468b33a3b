"""Moving many data projects to a new platform: discover, assess, convert, check and merge their assets.

Every job is a function of a session and the folder that holds `registry_assets` and `project_exports`, and works
on all projects at once unless it is given `projects`. A job that stores something also takes an `output_dir`;
without one it writes to a new place in the shared folder. A job that changes the registry stores it there too, so
its output folder can be the source folder, and the output folder, of the next job.
"""
