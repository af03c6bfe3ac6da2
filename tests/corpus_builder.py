"""Build a small corpus in the table layout from ``{rel_path: [lines]}``."""

import datetime as dt

from tests.conftest import write_table

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def build(folder, files, folders=None, extra_lines=(), events=(), runs=(), terms=(), repeat_lines=True):
    """Write lang_folders, text_files, text_lines, file_events and friends to ``folder``.

    ``files`` maps a path to its lines (``None`` entries are undecodable lines).
    Every file gets one ``created`` event; ``repeat_lines`` delivers each first
    line twice, as the scan sometimes does.
    """
    listing, lines, feed = [], [], []
    for i, (path, texts) in enumerate(sorted(files.items())):
        fid = 100 + i
        listing.append(dict(file_id=fid, folder_id=None, rel_path=path, file_name=path.split("/")[-1],
                            size_bytes=sum(len(t or "") for t in texts), modified_at=T0 + dt.timedelta(days=i)))
        for n, t in enumerate(texts):
            lines.append(dict(file_id=fid, line_no=n + 1, text=t))
            if repeat_lines and n == 0:
                lines.append(dict(file_id=fid, line_no=n + 1, text=t))
        feed.append(dict(event_id=1000 + i, file_id=fid, rel_path=path, action="created",
                         event_time=T0 + dt.timedelta(days=i), received_at=T0 + dt.timedelta(days=i, minutes=1)))
    listing.append(listing[0])
    lines.extend(extra_lines)
    feed.extend(events)
    if folders is None:
        names = sorted({p.split("/")[0] for p in files if "/" in p})
        folders = [dict(folder_id=i, folder_name=n, subfolders=["TXT"], created_at=T0) for i, n in enumerate(names)]
    write_table(folder, "lang_folders", folders)
    write_table(folder, "text_files", listing)
    write_table(folder, "text_lines", lines)
    write_table(folder, "file_events", feed)
    write_table(folder, "analysis_runs", list(runs))
    write_table(folder, "junk_substrings", list(terms))
    return {p: 100 + i for i, p in enumerate(sorted(files))}
