from lauter.cli import main

raise SystemExit(main())
