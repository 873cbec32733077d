"""Ready-made entry points. Each takes a session and a folder of input tables and returns a DataFrame.

They only wire tables to operators, plans and streams. A batch entry point that stores tables takes a
``warehouse_folder``, which outlives the session and can be used again. Without one, and for the replayed
streams, it works in a fresh warehouse under the session's checkpoint folder, which ends with the application.
"""
